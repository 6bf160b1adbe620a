import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.texts import collect_multiset, table, with_conflicting_columns
from tourlake.llm.mixing import cycled_weights, mix_sources, mixed_rows, word_count

DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS = {"B": 5, "a": 2, "b": 1, "empty": 5, "hot": 2, "é": 1, None: 5}


def weights(spark, weight_by_source: dict):
    return table(spark, list(weight_by_source.items()), "source string, weight int")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build sources that hit their cap immediately, after redistribution or never, plus duplicates and edge cases."""
    rng = random.Random(7)
    doc_counts = {"B": 8, "a": 38, "b": 60, "hot": 400, "é": 90, None: 150}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, rng.randint(1, 300)) for n, source in enumerate(sources)]
    rows += [(900, "hot", 10)] * 300
    return [
        *rows,
        (None, "b", 9000),
        (901, "empty", 0),
        (902, "empty", None),
        (903, "b", -4),
    ]


@pytest.fixture(scope="module")
def mix(many_partitions, corpus):
    docs_df = with_conflicting_columns(
        table(many_partitions, corpus, DOCS_SCHEMA), "row", "draw", "weight", "Target"
    )
    return mix_sources(
        docs_df, cycled_weights(docs_df, (5, 2, 1)), size=F.col("size"), shards=4
    )


def test_sampled_tokens_approximate_capped_source_targets(corpus, mix):
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, source, size in corpus:
        source_sizes[source] += max(size or 0, 0)
    targets = brute_force.capped_targets(
        source_sizes, WEIGHTS, sum(source_sizes.values())
    )
    assert {
        source for source in targets if targets[source] == 3 * source_sizes[source]
    } == {"B", "a", "empty"}
    rows = mix.documents.collect()
    assert len(rows) == len(corpus)
    for row in rows:
        size = max(row.size or 0, 0)
        assert (row.source_size, row.weight) == (source_sizes[row.source], "theirs")
        assert row.target == pytest.approx(targets[row.source])
        assert (
            0 <= row.taken <= 3 * size
            and abs(row.taken - len(row.mix_shards) * size) <= size / 2
        )
        assert abs(row.taken - size * row.target / max(row.source_size, 1)) <= size
        sampled_tokens[row.source] += row.taken
    quotas = mix.quotas.collect()
    for source, target in targets.items():
        source_quotas = [row for row in quotas if row.source == source]
        assert abs(sampled_tokens[source] - target) < 1 and sampled_tokens[
            source
        ] == sum(row.tokens for row in source_quotas)
        assert sum(row.tokens != 2048 * row.blocks for row in source_quotas) <= 1


def test_tiny_sources_are_spread_across_shards_without_changing_block_size(spark):
    rows = [
        *((n, "large", 2000) for n in range(1000)),
        *((-n, f"tiny {n}", 20) for n in range(1, 41)),
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    quotas = mix_sources(
        docs_df, cycled_weights(docs_df, (1,)), size=F.col("size"), shards=4
    ).quotas.collect()
    tiny_quotas = [row for row in quotas if row.source != "large" and row.tokens]
    assert sorted(row.blocks for row in quotas if row.source == "large") == [244] * 4
    assert [(row.blocks, row.tokens) for row in tiny_quotas] == [(0, 60)] * 40 and len(
        {row.shard for row in tiny_quotas}
    ) == 4


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, corpus, mix):
    def collect_sample(seed: int) -> Counter:
        docs_df = table(spark, corpus[::-1], DOCS_SCHEMA)
        reordered_mix = mix_sources(
            docs_df, weights(spark, WEIGHTS), size=F.col("size"), shards=4, seed=seed
        )
        return collect_multiset(mixed_rows(reordered_mix).select("doc_id", "mix_shard"))

    assert (
        collect_sample(0)
        == collect_multiset(mixed_rows(mix).select("doc_id", "mix_shard"))
        != collect_sample(1)
    )


def test_shard_quotas_follow_sainte_lague_order(spark):
    weight_by_source = {"a": 53, "b": 24, "c": 9, "d": 9, "e": 3, "f": 2}
    rows = [
        (100 * n + offset, source, 1)
        for n, source in enumerate([*weight_by_source, "unweighted"])
        for offset in range(20)
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    mix = mix_sources(
        docs_df,
        weights(spark, weight_by_source),
        size=F.col("size"),
        share=0.25,
        shards=5,
        block_tokens=1,
    )
    expected = Counter(
        (source, block_index // 7)
        for block_index, source in enumerate(
            brute_force.sainte_lague(weight_by_source, 35)
        )
    )
    assert (
        +Counter({(row.source, row.shard): row.blocks for row in mix.quotas.collect()})
        == expected
    )
    assert collect_multiset(mixed_rows(mix).select("source", "mix_shard")) == expected


def test_word_count_splits_on_ascii_whitespace(spark):
    docs_df = table(
        spark, list(enumerate([None, "", " \n", "a\xa0b\tc\vd ", "w " * 100_000]))
    )
    assert [
        row[0] for row in docs_df.orderBy("doc_id").select(word_count("text")).collect()
    ] == [0, 0, 0, 3, 100_000]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 0), (2, "a", None)]], ids=["no rows", "no words"]
)
def test_input_without_tokens_produces_no_samples_or_quotas(spark, rows):
    docs_df = table(spark, rows, DOCS_SCHEMA)
    mix = mix_sources(docs_df, cycled_weights(docs_df, (1,)), size=F.col("size"))
    assert (
        sorted(mix.documents.collect()) == [(*row, 0, 0, 0, []) for row in rows]
        and mix.quotas.isEmpty()
    )
