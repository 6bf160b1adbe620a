"""Tests for keyset pagination, which resumes from the last row's sort key."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import builders as make
from tests.comparing import get_executed_plan, values
from tourlake.operators.ordering import By, number_small_groups, page_after
from tourlake.operators.relational import create_report_df
from tourlake.queries.players import paginate_standings


def make_cursors_df(spark, *cursors: str):
    return create_report_df(
        spark, [{"cursor": cursor} for cursor in cursors], "cursor: string"
    )


@pytest.mark.parametrize(
    "descending, nulls_first", [(False, False), (True, False), (True, True)]
)
def test_pagination_handles_ties_and_nulls(spark, descending, nulls_first):
    rng = random.Random(3)
    records = [
        {
            "id": id,
            "tour": [None, "a", "a"][id % 3],
            "rate": rng.choice([None, 0.1, 1 / 3]),
            "name": name,
        }
        for id, name in enumerate(rng.choices([None, "", 'B"', "é"], k=36))
    ]
    df = create_report_df(
        spark, records, "id: int, tour: string, rate: double, name: string"
    )
    order = [By("rate", descending, nulls_first), "name", "id"]
    seen, page = [], page_after(df, ["tour"], order, 7).collect()
    while page:
        seen += [(row.id, row.place) for row in page]
        page = page_after(
            df,
            ["tour"],
            order,
            7,
            make_cursors_df(spark, *(row.cursor for row in page)),
        ).collect()
    assert sorted(seen) == values(number_small_groups(df, ["tour"], order), "id place")


def test_deep_page_is_limited_before_shuffle_and_stable_after_inserts(spark):
    df, extended_df = (
        spark.range(start, 50_000).selectExpr("id div 100000 AS tour", "id")
        for start in (0, -5)
    )
    [cursor] = values(
        page_after(df, ["tour"], ["id"], 30_000).filter("place = 30000"), "cursor"
    )
    page_df = page_after(
        extended_df, ["tour"], ["id"], 2, make_cursors_df(spark, cursor)
    )
    assert ", Partial" in get_executed_plan(
        page_df
    ) and "rangepartitioning" not in get_executed_plan(page_df)
    assert values(page_df, "place id") == [(30_001, 30_000), (30_002, 30_001)]
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        page_after(
            df, ["tour"], ["id"], 2, make_cursors_df(spark, "no cursor")
        ).collect()


def test_paginate_standings_resumes_from_cursor(spark, tmp_path):
    players = [
        make.player(str(n), position=str(n) if n < 18 else "CUT") for n in range(1, 21)
    ]
    folder = make.Tables().loaded(make.event("a"), *players).write(tmp_path)
    first_page = values(paginate_standings(spark, folder), "place player_id cursor")
    assert [row[:2] for row in first_page] == [(n, str(n)) for n in range(1, 17)]
    next_page_df = paginate_standings(spark, folder, cursor=first_page[-1][2])
    assert values(next_page_df, "place avg_finish") == [
        (17, 17.0),
        (18, None),
        (19, None),
        (20, None),
    ]
