import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    apply_random_edits,
    sample_words,
    table,
    with_conflicting_columns,
)
from tourlake.llm import cues, queries, toxicity

# Synthetic insults. Those that share a prefix are too rare to learn individually.
INSULTS = [
    "Zorkish!",
    "quaxhead",
    *(f"vexwit{a}{b}" for a in "abcdefgh" for b in "abcdefgh"),
]
PRIOR = 0.2


def scores(model, docs_df) -> np.ndarray:
    return np.array(
        [
            row[0]
            for row in docs_df.orderBy("doc_id").select(model.score("text")).collect()
        ]
    )


def make_rare_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus in which every fifth document is toxic."""
    rng, rows = random.Random(12), []
    for doc_id in range(1500):
        words = sample_words(rng, rng.randint(10, 200))
        if doc_id % 5 == 0:
            words += rng.choices(
                INSULTS[:2] if doc_id % 2 else INSULTS[2:], k=2 + len(words) // 40
            )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


@pytest.fixture(scope="module")
def confirmed() -> list[tuple]:
    return [(doc_id,) for doc_id in [*range(0, 500, 5), 0, None, 99_999]]


@pytest.fixture(scope="module")
def model(many_partitions, corpus, confirmed):
    rows = [*corpus, *corpus[:1] * 700, (None, "no id"), (-1, None), (-2, "")]
    docs_df = with_conflicting_columns(
        table(many_partitions, rows), "id", "toxic", "confirmed", "cue"
    )
    return toxicity.fit_toxicity_model(
        docs_df, table(many_partitions, confirmed, "doc_id long"), PRIOR
    )


def test_classifies_unlabelled_toxic_and_clean_texts(spark, corpus, model):
    predicted_toxic = scores(model, table(spark, corpus[500:])) >= 0.3
    is_toxic = np.arange(500, 1500) % 5 == 0
    assert (
        predicted_toxic[is_toxic].mean() >= 0.97
        and predicted_toxic[~is_toxic].mean() <= 0.01
    )


def test_scores_full_texts_and_unseen_word_forms(spark, model):
    long_text = "ba " * 750_000
    texts = [
        None,
        "",
        " !? ",
        long_text,
        f"{long_text} quaxhead zorkish {long_text}",
        "you VEXWITLING, you vexwitty",
    ]
    actual = scores(model, table(spark, list(enumerate(texts))))
    assert (actual >= 0.3).tolist() == [False] * 4 + [True] * 2
    assert 0 <= actual[0] == actual[1] == actual.min()
    assert scores(model, table(spark, [(1, None)])).tolist() == [actual[0]]


def test_detects_toxic_text_padded_with_clean_text(spark, corpus, model):
    rng = random.Random(13)
    padding = (
        " ".join(sample_words(rng, count))
        for _ in range(500)
        for count in (rng.randint(0, 300), 5000)
    )
    padded_rows = [
        (doc_id, f"{next(padding)} {text} {next(padding)}")
        for doc_id, text in corpus[1000:]
    ]
    predicted_toxic = scores(model, table(spark, padded_rows)) >= 0.3
    is_toxic = np.arange(1000, 1500) % 5 == 0
    assert (
        predicted_toxic[is_toxic].mean() >= 0.97
        and predicted_toxic[~is_toxic].mean() <= 0.01
    )


def test_scores_match_brute_force(many_partitions, corpus):
    rows, toxic_ids = corpus[:600], range(0, 400, 5)
    docs_df = table(many_partitions, rows)
    confirmed_df = table(
        many_partitions, [(doc_id,) for doc_id in toxic_ids], "doc_id long"
    )
    expected = brute_force.toxicity_scores(
        [text for _, text in rows], list(toxic_ids), PRIOR
    )
    assert scores(
        toxicity.fit_toxicity_model(docs_df, confirmed_df, PRIOR), docs_df
    ) == pytest.approx(expected, abs=1e-6)


def test_retains_all_significant_cues(spark, corpus):
    # Each synthetic insult appears in 6 of 100 otherwise unrelated documents.
    rng = random.Random(15)
    toxic_docs = {doc_id: [] for doc_id in range(2000, 2100)}
    insults = make_rare_words(rng, 1500)
    for insult in insults:
        for doc_id in rng.sample(list(toxic_docs), 6):
            toxic_docs[doc_id].append(insult)
    rows = [
        *(row for row in corpus if row[0] % 5),
        *((doc_id, " ".join(words)) for doc_id, words in toxic_docs.items()),
    ]
    confirmed = table(spark, [(doc_id,) for doc_id in toxic_docs], "doc_id long")
    model = toxicity.fit_toxicity_model(
        table(spark, rows), confirmed, len(toxic_docs) / len(rows)
    )
    assert model.is_cue(insults).all()


@pytest.mark.parametrize("edits", [0, 5], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_dominate_training_sample(
    spark, corpus, confirmed, edits
):
    rng = random.Random(16)
    original_words = make_rare_words(rng, 1500) + INSULTS[:2] * 20
    duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, original_words, edits)))
        for doc_id in range(2000, 2400)
    ]
    confirmed_df = table(
        spark, [*confirmed, *((doc_id,) for doc_id, _ in duplicates)], "doc_id long"
    )
    # The other 100 confirmed documents fit within max_confirmed only if the duplicates count as one.
    model = toxicity.fit_toxicity_model(
        table(spark, [*corpus, *duplicates]), confirmed_df, PRIOR, max_confirmed=101
    )
    predicted_toxic = scores(model, table(spark, corpus[500:])) >= 0.3
    is_toxic = np.arange(500, 1500) % 5 == 0
    assert (
        predicted_toxic[is_toxic].mean() >= 0.97
        and predicted_toxic[~is_toxic].mean() <= 0.01
    )
    assert not model.is_cue(original_words[:1500]).any()


def test_labelled_duplicates_do_not_skew_class_prior(spark, corpus):
    rng = random.Random(17)
    originals = [
        " ".join(sample_words(rng, 200) + insults) for insults in ([], INSULTS[:2] * 3)
    ]

    def train_with_duplicates(num_duplicates: int) -> toxicity.ToxicityModel:
        duplicate_ids = range(2000, 2000 + num_duplicates)
        docs = [
            *corpus,
            *((i, f"{originals[i % 3 > 0]} {'!' * (i % 50)}") for i in duplicate_ids),
        ]
        labels = [
            *((i, int(i % 5 == 0)) for i in range(500)),
            *((i, int(i % 3 > 0)) for i in duplicate_ids),
        ]
        return queries.train_toxicity_model(
            table(spark, docs), table(spark, labels, "doc_id long, toxic int")
        )

    baseline = train_with_duplicates(12)
    duplicated = train_with_duplicates(900)
    assert np.array_equal(
        duplicated.cues, baseline.cues
    ) and duplicated.bias == pytest.approx(baseline.bias, abs=0.05)


def test_sampling_is_independent_of_row_order(spark, corpus, confirmed):
    first, second = (
        toxicity.fit_toxicity_model(
            table(spark, rows),
            table(spark, confirmed, "doc_id long"),
            PRIOR,
            max_confirmed=40,
        )
        for rows in (corpus, corpus[::-1])
    )
    assert np.array_equal(first.cues, second.cues) and first.weights == pytest.approx(
        second.weights
    )


@pytest.mark.parametrize("loss", [toxicity.sigmoid_loss, toxicity.log_loss])
@pytest.mark.parametrize(
    "unlabelled_margin, sign", [(1.0, 1), (-9.0, -1)], ids=["plain", "overfitted"]
)
def test_gradient_corrects_negative_clean_class_risk(loss, unlabelled_margin, sign):
    # One confirmed and one unlabelled document, each with a unique cue, so each margin equals that cue's weight.
    margins = np.array([3.0, unlabelled_margin])
    windows = cues.WindowCueMatrix(*[np.arange(2)] * 3, counts=np.ones(2))

    def compute_risk(margins: np.ndarray) -> float:
        clean_risk = loss(margins)[0][1] - PRIOR * loss(margins)[0][0]
        return PRIOR * loss(-margins)[0][0] + abs(clean_risk)

    gradient = toxicity.compute_corrected_gradient(
        toxicity.compute_risk_terms(
            windows, np.array([-PRIOR, 1]), np.append(margins, 0), loss
        )
    )
    assert np.sign(gradient[1]) == sign
    finite_differences = [
        (compute_risk(margins + step) - compute_risk(margins)) / 1e-6
        for step in 1e-6 * np.eye(2)
    ]
    assert gradient == pytest.approx(
        [*finite_differences, sum(finite_differences)], abs=1e-5
    )


def test_only_near_duplicates_share_most_signatures():
    rng = random.Random(18)
    original = make_rare_words(rng, 400)
    texts = [
        original,
        apply_random_edits(rng, original, 2),
        original[:3] + make_rare_words(rng, 9),
        original[:2],
        [],
    ]
    first, *others = cues.signatures(
        cues.tokenize_texts(pa.array(map(" ".join, texts)))
    )
    assert [
        2 * np.sum(first == other) // cues.NUM_SIGNATURES > 0 for other in others
    ] == [True, False, False, False]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "quaxhead"), (2, None)], [(1, ""), (9, None)]],
    ids=["no documents", "none confirmed", "no words"],
)
def test_scores_are_zero_without_confirmed_texts(spark, rows):
    model = toxicity.fit_toxicity_model(
        table(spark, rows), table(spark, [(9,)], "doc_id long"), PRIOR
    )
    assert scores(model, table(spark, rows)).tolist() == [0] * len(rows)
