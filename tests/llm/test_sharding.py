import math
import random
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.texts import collect_multiset, table, with_conflicting_columns
from tourlake.llm.sharding import assign_shards, stored_bytes, write_shards

DOCS_SCHEMA = "doc_id long, text string, source string, score double"


def shard(docs_df, dimensions=("source", "score"), **options):
    return assign_shards(
        docs_df, dimensions, size=stored_bytes("text"), group=F.col("text"), **options
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with source skew, one text in a third of the rows, small duplicate groups and edge cases."""
    rng = random.Random(6)
    sources = ["hot", "hot", "a", "b", "c", None]
    rows = [
        (n, f"{n} é" * rng.randint(1, 30), rng.choice(sources), rng.random())
        for n in range(1000)
    ]
    rows += [
        (2000 + n, rows[n % 20][1], rng.choice(sources), rng.random())
        for n in range(60)
    ]
    rows += [(3000, "the same row " * 8, "hot", 0.5)] * 550
    return [
        *rows,
        (None, None, None, None),
        (-1, "", "a", math.nan),
        (-2, "x", "a", -math.inf),
    ]


def test_shards_are_balanced_complete_and_independent_of_partitioning(
    spark, many_partitions, corpus
):
    docs_df = with_conflicting_columns(
        table(many_partitions, corpus, DOCS_SCHEMA),
        "row",
        "given",
        "bytes",
        "unit",
        "Slot",
    )
    sharded_df = shard(docs_df, shards=6)
    assert sharded_df.columns == [*docs_df.drop("slot").columns, "shard", "slot"]
    shard_sizes = defaultdict(int)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_df.collect():
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(6)) and max(
        shard_sizes.values()
    ) < 1.04 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(corpus)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["the same row " * 8]
    rerun_df = shard(table(spark, corpus[::-1], DOCS_SCHEMA), shards=6)
    assert collect_multiset(
        rerun_df.select("doc_id", "shard", "slot")
    ) == collect_multiset(sharded_df.select("doc_id", "shard", "slot"))


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(9)
    rows = [
        (n, f"{n} " * rng.randint(1, 50), rng.random(), rng.expovariate(0.1))
        for n in range(500)
    ]
    sharded_df = shard(
        table(spark, rows, "doc_id long, text string, x double, y double"),
        ["x", "y"],
        shards=7,
    )
    expected = brute_force.kd_shards(
        [(doc_id, len(text) + 1, point) for doc_id, text, *point in rows], 7
    )
    assert dict(sharded_df.select("doc_id", "shard").collect()) == expected


def test_duplicates_are_colocated_unless_split_by_a_median(spark):
    rng = random.Random(5)
    texts = [f"{n:05}" for n in range(3700)] + [f"copy{n % 5}" for n in range(300)]
    rows = [
        (doc_id, text, rng.choice("abcdef"), rng.random())
        for doc_id, text in enumerate(texts)
    ]
    duplicate_groups = (
        shard(table(spark, rows, DOCS_SCHEMA), shards=8)
        .filter("text LIKE 'copy%'")
        .groupBy("text")
    )
    shard_counts = sorted(
        count for _, count in duplicate_groups.agg(F.countDistinct("shard")).collect()
    )
    assert shard_counts[:3] == [1, 1, 1] and shard_counts[-1] <= 2


def test_grid_is_partitioned_into_quadrants_and_written_in_order(spark, tmp_path):
    rows = [(4 * x + y, f"{x}{y}", x, 1000 * y) for x, y in product(range(4), repeat=2)]
    grid_df = table(spark, rows, "doc_id long, text string, x int, y int")
    write_shards(shard(grid_df, ["x", "y"], target_bytes=13), str(tmp_path / "shards"))
    shard_files = [
        sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        for shard_id in range(4)
    ]
    written_ids = [
        [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        for files in shard_files
    ]
    assert written_ids == [[0, 1, 4, 5], [2, 3, 6, 7], [8, 9, 12, 13], [10, 11, 14, 15]]


def test_median_is_weighted_by_bytes(spark):
    rows = [
        (0, "x" * 100_000, "a", 0.0),
        *((n, f"{n}" * 20_000, "a", float(n)) for n in range(1, 6)),
    ]
    sharded_df = shard(table(spark, rows, DOCS_SCHEMA), shards=2).orderBy("doc_id")
    assert [(row.shard, row.slot) for row in sharded_df.collect()] == [
        (0, 0),
        *((1, slot) for slot in range(5)),
    ]


def test_single_dimension_shards_match_reference_kd_tree(spark):
    rows = [(n, f"{n:03}", "a", float(n * 37 % 120)) for n in range(120)]
    sharded_df = shard(table(spark, rows, DOCS_SCHEMA), ["score"], shards=6)
    expected = brute_force.kd_shards(
        [(doc_id, 4, [score]) for doc_id, _, _, score in rows], 6
    )
    assert dict(sharded_df.select("doc_id", "shard").collect()) == expected


def test_empty_table_returns_no_rows(spark):
    assert shard(table(spark, [], DOCS_SCHEMA), shards=2).count() == 0


@pytest.mark.parametrize("how", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}])
def test_rejects_invalid_shard_count_arguments(spark, how):
    with pytest.raises(ValueError):
        shard(table(spark, [], DOCS_SCHEMA), **how)
