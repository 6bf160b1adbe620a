"""Tests for rankings against a brute-force reference, both in a single window and sliced across tasks."""

import random
from collections import defaultdict
from itertools import accumulate, groupby

import pyarrow as pa
import pytest

from tests.comparing import values
from tourlake.operators import ordering
from tourlake.operators.ordering import By, desc
from tourlake.operators.relational import search

ORDER = (desc("score"), "id")


def generate_rows():
    rng = random.Random(3)
    return [
        {
            "id": row_id,
            "tour": rng.choice(["hot"] * 6 + ["unbroken", "small", None]),
            "score": rng.choice([None, *range(5)]),
            "ranked": rng.random() < 0.8,
        }
        for row_id in range(200)
    ]


ROWS = [
    row | {"ranked": row["ranked"] or row["tour"] == "unbroken"}
    for row in generate_rows()
]


def sorted_groups(by_tour=True):
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (row["score"] is None, -(row["score"] or 0), row["id"])
    ):
        groups[row["tour"] if by_tour else None].append(row)
    return groups.values()


@pytest.fixture(
    params=[1000, 40, 2],
    ids=["no group sliced", "hot group sliced", "all groups sliced"],
)
def rows(request, spark):
    session = spark.newSession()
    session.conf.set(ordering.MAX_WINDOW_ROWS_SETTING, request.param)
    return session.createDataFrame(pa.Table.from_pylist(ROWS))


@pytest.mark.parametrize("group", [("tour",), ()])
def test_row_numbers_match_reference(rows, group):
    expected = [
        (row["id"], place)
        for rows in sorted_groups(bool(group))
        for place, row in enumerate(rows, 1)
    ]
    numbered_df = ordering.number_rows(rows, group, ORDER)
    assert numbered_df.dtypes == [*rows.dtypes, ("place", "int")]
    assert values(numbered_df, "id place") == sorted(expected)


def test_running_counts_match_reference(rows):
    expected = [
        (row["id"], count)
        for group in sorted_groups()
        for row, count in zip(group, accumulate(int(row["ranked"]) for row in group))
    ]
    assert values(
        ordering.number_rows(rows, ["tour"], ORDER, seen="ranked"), "id seen"
    ) == sorted(expected)


def test_streaks_match_reference(rows):
    expected = []
    for group in sorted_groups():
        run_no = 0
        for ranked, run_rows in groupby(group, lambda row: row["ranked"]):
            ids = [row["id"] for row in run_rows]
            run_no += ranked
            expected += [
                (id_, run_no, len(ids)) if ranked else (id_, None, None) for id_ in ids
            ]
    streaks_df = ordering.number_streaks(rows, ["tour"], ORDER, "start_no", "ranked")
    assert values(streaks_df, "id run_no run_length") == sorted(expected)


def test_paginate_clamps_out_of_range_page_to_last_page(rows):
    expected = []
    for group in sorted_groups():
        pages = [group[start : start + 8] for start in range(0, len(group), 8)]
        page = min(5, len(pages) - 1)
        expected += [(row["id"], page, len(group), len(pages)) for row in pages[page]]
    page_df = ordering.paginate(rows, ["tour"], ORDER, page=5, size=8)
    assert values(page_df, "id page total_rows total_pages") == sorted(expected)


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_per_group_matches_reference(rows, k):
    expected = sorted(row["id"] for group in sorted_groups() for row in group[:k])
    assert values(ordering.top_k_per_group(rows, ["tour"], ORDER, k), "id") == expected


def test_number_streaks_handles_empty_input(rows):
    assert (
        ordering.number_streaks(
            rows.limit(0), ["tour"], ORDER, "start_no", "ranked"
        ).count()
        == 0
    )


def test_skewed_group_is_split_across_window_partitions(as_if_large, monkeypatch):
    slice_sizes = []

    def record_slice_sizes(slices, counts):
        slice_sizes.extend(values(slices.groupBy("_group", "_slice").count(), "count"))
        return slices

    monkeypatch.setattr(ordering, "_stitch_counts", record_slice_sizes)
    ordering.number_rows(
        as_if_large.createDataFrame(pa.Table.from_pylist(ROWS)), ["tour"], ORDER
    )
    assert sum(slice_sizes) == len(ROWS) and max(slice_sizes) <= 15


def test_ordering_supports_unicode_collation(spark):
    names_df = spark.createDataFrame(pa.table({"name": ["Zed", "abe", "Éva"]}))
    assert values(
        ordering.top_k_per_group(names_df, (), [By.named("name")], 3), "place name"
    )[0] == (1, "Zed")
    collated_df = ordering.top_k_per_group(
        names_df, (), [By.named("name", collation="UNICODE")], 3
    )
    assert values(collated_df, "place name") == [(1, "abe"), (2, "Éva"), (3, "Zed")]


@pytest.mark.parametrize(
    ("term", "found"),
    [("%", [1]), ("o'n", [2]), ("É", [3]), ("bc", []), ("", [1, 2, 3, 4])],
)
def test_search_matches_literal_text_within_a_single_column(spark, term, found):
    table = pa.table(
        {
            "id": [1, 2, 3, 4],
            "a": ["5%", "O'Neil", None, "ab"],
            "b": ["e", None, "éva", "cd"],
        }
    )
    assert values(search(spark.createDataFrame(table), ["a", "b"], term), "id") == found
