import random
from fractions import Fraction

import pytest
from pyspark import TaskContext

from tests.llm import brute_force
from tests.llm.texts import (
    collect_multiset,
    apply_random_edits,
    sample_words,
    table,
    with_conflicting_columns,
)
from tourlake.llm import graph, jaccard, words
from tourlake.llm.frames import saved_stages
from tourlake.llm.jaccard import (
    choose_prefix_boundary,
    drop_near_duplicates,
    jaccard_join,
)


def make_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build near-duplicate clusters of varying size, a similarity chain, shared passages and edge cases.

    One cluster is too large to fit in a single block.
    """
    rng = random.Random(2)
    shared_passage, texts = sample_words(rng, 60), []
    for length, n_copies, max_edits in [
        (70, 300, 3),
        (400, 8, 14),
        (6000, 3, 90),
        *((n, 5, 1) for n in range(1, 45, 2)),
    ]:
        original = sample_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    texts += [sample_words(rng, rng.randint(0, 25)) + shared_passage for _ in range(60)]
    chain_words = sample_words(rng, 200)
    texts += [chain_words[start : start + 60] for start in range(0, 140, 5)]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "ONE\n",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a " * 7,
        "a " * 5,
        "a " * 4,
    ]
    docs = [*map(" ".join, texts), *edge_cases]
    rng.shuffle(docs)
    return [
        *enumerate(docs, -5),
        (7, docs[12]),
        (7, "another text"),
        (None, docs[0]),
        (None, None),
    ]


@pytest.mark.parametrize(
    "boundary", [None, 0, 9, 1000], ids=["by cost", "all scan", "both", "all enumerate"]
)
def test_join_matches_brute_force_for_each_boundary(
    many_partitions, corpus, boundary, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_BLOCKS", 2)
    docs_df = with_conflicting_columns(
        table(many_partitions, corpus), "id", "size", "node", "n_links", "component_id"
    )
    assert collect_multiset(
        jaccard_join(docs_df, boundary=boundary)
    ) == brute_force.jaccard_join(corpus)


def test_custom_shingle_size_and_threshold_allow_single_shingle_match(spark, corpus):
    docs = [*corpus[:200], (900, "x y"), (901, "x y z")]
    result_df = jaccard_join(table(spark, docs), shingle_words=2, threshold=0.5)
    assert collect_multiset(result_df) == brute_force.jaccard_join(
        docs, n=2, percent=50
    )


def test_threshold_is_inclusive(spark):
    # Sharing 80 of 100 shingles meets the threshold; sharing 79 does not.
    docs = [
        (1, make_numbered_words(104)),
        (2, make_numbered_words(84)),
        (3, make_numbered_words(104, "v")),
        (4, make_numbered_words(83, "v")),
    ]
    result_df = jaccard_join(table(spark, docs))
    assert sorted(result_df.collect()) == [
        (1, 100, 1, 1),
        (2, 80, 1, 1),
        (3, 100, 3, 0),
        (4, 79, 4, 0),
    ]


def test_boundary_increases_for_common_shingle_but_not_for_full_blocks_or_common_subsets(
    spark,
):
    def compute_boundary(
        n_blocks: int, sets_per_block: int = 1, n_shared: int = 1
    ) -> int:
        sets = [
            (
                block,
                [hash((width, n, n >= n_shared and block + 1)) for n in range(width)],
            )
            for width in (2, 5, 9)
            for block in range(n_blocks)
        ]
        return choose_prefix_boundary(
            table(spark, sets * sets_per_block, "block long, prefix array<long>")
        )

    assert [
        compute_boundary(2),
        compute_boundary(10),
        compute_boundary(30),
        compute_boundary(100),
    ] == [0, 2, 5, 9]
    assert [
        compute_boundary(100, sets_per_block=20),
        compute_boundary(100, n_shared=4),
    ] == [2, 2]


def test_chosen_boundary_produces_far_fewer_join_rows_than_scan_only(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            n,
            10,
            8,
            [rng.randrange(400) * 4 + position for position in range(4)] + [0] * 6,
        )
        for n in range(3000)
    ]
    sets_df = table(
        spark,
        rows,
        "block long, node long, size long, least_overlap int, shingles array<long>",
    )
    sets_df = sets_df.selectExpr("*", "slice(shingles, 1, 4) AS prefix")

    def count_join_rows(boundary: int) -> int:
        with saved_stages(spark) as save:
            return jaccard.generate_block_pairs(
                save(jaccard.build_inverted_index(sets_df, boundary, Fraction(4, 5))),
                save,
            ).count()

    assert (
        0 < 50 * count_join_rows(choose_prefix_boundary(sets_df)) < count_join_rows(0)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, make_numbered_words(50)),
        (2, make_numbered_words(51)),
        (2, make_numbered_words(51)),
        (None, make_numbered_words(52)),
        (2, "same id"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (None, "no id"), (5, None), (6, "")]), "key", "given"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (2, make_numbered_words(51)),
        (2, "same id"),
        (None, "no id"),
        (5, None),
        (6, ""),
    ]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == dict.fromkeys(
        expected, 1
    )


def test_null_and_blank_texts_form_singleton_components(spark):
    result_df = jaccard_join(table(spark, [(1, None), (2, ""), (3, " \n"), (4, "")]))
    assert sorted(result_df.collect()) == [
        (doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = jaccard_join(table(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        0,
    )


def test_task_retries_do_not_change_results(spark, corpus, monkeypatch):
    def fail_first_attempt(func):
        def wrapper(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("simulated loss of an executor")
            return func(*args)

        return wrapper

    monkeypatch.setattr(words, "hash_ngrams", fail_first_attempt(words.hash_ngrams))
    monkeypatch.setattr(graph, "tile_links", fail_first_attempt(graph.tile_links))
    assert collect_multiset(
        jaccard_join(table(spark, corpus[:150]))
    ) == brute_force.jaccard_join(corpus[:150])
