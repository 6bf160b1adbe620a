import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import END_TOKEN, NgramCounts
from tests.llm.texts import VOCABULARY, table, with_conflicting_columns
from tourlake.llm.language_model import fit_weights, score_corpus

HOLDOUT_START_ID = 300


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate texts from a second-order Markov chain, with edge cases in both the training and holdout sets."""
    rng, texts = random.Random(5), []
    for _ in range(340):
        word_ids = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randrange(40)):
            word_ids.append(
                (word_ids[-1] + 2 * word_ids[-2]) % 12
                if rng.random() < 0.7
                else rng.randrange(40)
            )
        texts.append(" ".join(VOCABULARY[word_id] for word_id in word_ids))
    edge_cases = [None, "", " \n", "BA\tBan É é", "ba " * 3000]
    return [
        *enumerate(texts),
        *enumerate(edge_cases, -10),
        *enumerate([*edge_cases, "unheard of"], 400),
        (1, texts[1]),
        (None, "ba"),
    ]


@pytest.fixture(scope="module")
def training(corpus) -> list[str | None]:
    return [
        text for doc_id, text in corpus if doc_id is None or doc_id < HOLDOUT_START_ID
    ]


@pytest.fixture(scope="module")
def scored(many_partitions, corpus):
    docs_df = with_conflicting_columns(
        table(many_partitions, corpus), "id", "trains", "tunes", "score", "chunk"
    )
    scores_df, weights = score_corpus(docs_df, F.col("doc_id") >= HOLDOUT_START_ID)
    return scores_df.collect(), weights


def test_scores_match_brute_force(corpus, training, scored):
    rows, weights = scored
    counts = NgramCounts(training, 3)
    text_by_id = dict(corpus)
    assert len(rows) == len(corpus)
    for doc_id, held_out, *metrics in rows:
        assert held_out == (doc_id is not None and doc_id >= HOLDOUT_START_ID)
        assert metrics == pytest.approx(
            counts.scores(text_by_id[doc_id], weights), rel=1e-9
        )


def test_probabilities_sum_to_one(training, scored):
    counts = NgramCounts(training, 3)
    tokens = [ngram[0] for ngram in counts.ngrams if len(ngram) == 1] + ["unknown"]
    assert END_TOKEN in tokens
    for context in [
        (None, None),
        (None, "ba"),
        ("ba", "ban"),
        ("never", "ba"),
        ("never", "seen"),
    ]:
        ngrams_per_token = (
            [(token,), (context[1], token), (*context, token)] for token in tokens
        )
        assert sum(
            counts.probability(ngrams, scored[1]) for ngrams in ngrams_per_token
        ) == pytest.approx(1)


def test_weights_are_fitted_with_leave_one_out_counts(spark, training, scored):
    tuning_df = table(spark, list(enumerate(training))).filter(
        "pmod(xxhash64(text), 10) = 0"
    )
    observations = []
    for index, text in tuning_df.collect():
        leave_one_out_counts = NgramCounts(training[:index] + training[index + 1 :], 3)
        for ngrams in leave_one_out_counts.endings(text):
            context_count = leave_one_out_counts.contexts[ngrams[2][:-1]]
            trigram_prob = leave_one_out_counts.ngrams[ngrams[2]] / max(
                context_count, 1
            )
            observations.append(
                (
                    context_count.bit_length(),
                    trigram_prob
                    / leave_one_out_counts.probability(ngrams[:2], scored[1]),
                )
            )
    buckets, ratios = map(np.array, zip(*observations))
    assert scored[1][2] == pytest.approx(
        fit_weights(buckets, ratios, np.ones(len(observations))), abs=2e-3
    )


def test_holdout_perplexity_beats_unigram_baseline(scored):
    rows = [row for row in scored[0] if row.held_out and row.doc_id < 400]
    n_tokens = sum(row.n_tokens for row in rows)
    perplexity, unigram_perplexity = (
        10 ** (-sum(row[column] for row in rows) / n_tokens)
        for column in ("score", "base_score")
    )
    assert perplexity < 0.7 * unigram_perplexity


def test_expectation_maximisation_recovers_known_mixture():
    # The two outcomes have probabilities 0.9 and 0.1 at this n-gram order and 0.5 each at the lower orders.
    # They are observed in an 80:20 ratio.
    weights = fit_weights(
        np.array([3, 3]), np.array([1.8, 0.2]), np.array([80_000, 20_000])
    )
    assert weights[[0, 3, 4]] == pytest.approx([0, 0.75, 0.5], abs=1e-3)


def test_scores_are_zero_without_training_data(spark):
    scores_df, _ = score_corpus(
        table(spark, [(1, "a b"), (2, None)]), F.lit(True), order=2
    )
    assert sorted(scores_df.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_corpus(table(spark, []), order=1).scores.count() == 0
