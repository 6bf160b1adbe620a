import random

import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    collect_multiset,
    sample_words,
    table,
    with_conflicting_columns,
)
from tourlake.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION = "A train leaves the northern station at noon and travels east at sixty miles an hour"


@pytest.mark.parametrize("broadcast_words", [1000, 0], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force(many_partitions, broadcast_words):
    rng = random.Random(8)
    items = [
        sample_words(rng, length)
        for length in (1, 2, 5, 6, 9, 10, 11, 12, 13, 14, 30, 45)
    ]
    items += [["ha"] * 40, items[2], items[-1]]
    docs = []
    for id in range(120):
        passage = [
            word if rng.random() > id / 300 else "other" for word in rng.choice(items)
        ]
        words = (
            sample_words(rng, rng.randint(0, 9))
            + passage[id % 3 :]
            + sample_words(rng, rng.randint(0, 9))
        )
        docs.append((id, " ".join(words)))
    benchmark = [(id, " ".join(words)) for id, words in enumerate(items)]
    max_matches = {
        (id, item_id): brute_force.max_window_matches(text, item_text)
        for id, text in docs
        for item_id, item_text in benchmark
    }
    expected = {
        (*pair, matches)
        for pair, matches in max_matches.items()
        if matches >= min(10, len(items[pair[1]]))
    }
    assert {10, 11, 12, 13} <= {
        matches for *_, matches in expected
    } and 9 in max_matches.values()
    input_dfs = table(many_partitions, docs), table(
        many_partitions, benchmark, BENCHMARK_SCHEMA
    )
    overlaps_df = find_overlaps(*input_dfs, broadcast_words=broadcast_words)
    assert collect_multiset(
        overlaps_df.select("doc_id", "item_id", "matches")
    ) == dict.fromkeys(expected, 1)


def test_checks_full_text_of_each_row_independently(spark):
    perturbed = (
        QUESTION.upper()
        .replace(" ", "### |\n")
        .replace("NOON", "dawn")
        .replace("SIXTY", "ten")
    )
    contaminated = [
        (1, "filler " * 50_000 + QUESTION),
        (2, perturbed),
        (2, perturbed),
        (None, QUESTION),
        (6, "Yes or no?"),
    ]
    clean = [
        (2, "same id"),
        (None, "no id"),
        (3, None),
        (4, ""),
        (5, QUESTION[:44]),
        (7, "yes or maybe no"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, contaminated + clean), "key", "words", "seed", "overlaps", "given"
    )
    items = [
        (8, QUESTION + "?"),
        (7, QUESTION),
        (9, None),
        (10, ""),
        (None, "yes or no"),
    ]
    benchmark_df = with_conflicting_columns(
        table(spark, items, BENCHMARK_SCHEMA), "item", "doc_id"
    )
    flagged_rows = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(flagged_rows) == len(contaminated + clean)
    actual = sorted(
        (row.doc_id or 0, *map(tuple, row.overlaps))
        for row in flagged_rows
        if row.contaminated
    )
    expected_spans = [
        (0, 0, 16, 13),
        (1, 50_000, 50_016, 13),
        (2, 0, 16, 11),
        (2, 0, 16, 11),
    ]
    assert actual == [
        *((id, (7, *span), (8, *span)) for id, *span in expected_spans),
        (6, (None, 0, 3, 3)),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df.select("doc_id", "text")
    ) == dict.fromkeys(clean, 1)


def test_min_words_excludes_short_benchmark_items(spark):
    benchmark_df = table(
        spark, [(1, "Who wrote War and Peace?"), (2, "War and Peace")], BENCHMARK_SCHEMA
    )
    docs_df = table(
        spark,
        [
            (5, "They asked: who wrote War and Peace? Nobody knew."),
            (6, "Who wrote War and Pieces?"),
        ],
    )
    assert sorted(find_overlaps(docs_df, benchmark_df).collect()) == [
        (5, 1, 2, 7, 5),
        (5, 2, 4, 7, 3),
    ]
    assert find_overlaps(docs_df, benchmark_df, min_words=4).collect() == [
        (5, 1, 2, 7, 5)
    ]


def test_text_without_spaces_is_matched_by_character(spark):
    # A synthetic question in Chinese; the document contains it with one character substituted.
    benchmark_df = table(
        spark, [(1, "一列火车中午从北站出发向东行驶")], BENCHMARK_SCHEMA
    )
    overlaps_df = find_overlaps(
        table(spark, [(5, "题目：一列火车下午从北站出发向东行驶。")]), benchmark_df
    )
    assert overlaps_df.collect() == [(5, 1, 2, 17, 12)]


def test_empty_inputs_produce_no_overlaps(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert flag_contaminated(
        table(spark, [(1, QUESTION)]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, False, [])]


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SeedConfig(masks=("11111",))
    assert SeedConfig(matches=12, masks=("11111",))
