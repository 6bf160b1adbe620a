"""Train a toxicity classifier with positive-unlabelled (PU) learning, which needs no clean examples.

Unlabelled text is toxic at a known rate, the class prior. The risk on clean text is therefore the risk on unlabelled
text minus the prior times the risk on confirmed toxic text. Overfitting drives this estimate below zero, in which case
the non-negative risk estimator (Kiryo, Niu, du Plessis and Sugiyama, 2017) reverses its gradient.

The features are counts of cues: word forms (words and prefixes) that are significantly more common in confirmed texts.
A text's score is the maximum over its windows and cue weights are non-negative, so clean text cannot dilute a toxic
passage.

Spark counts cues over all texts and aggregates the risk and its gradient over all texts at every training step. Corpus
text is never shuffled, and collected results have at most one row per slot of a fixed-size Bloom filter.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm import cues, words
from tourlake.llm.cues import DuplicateWeights, FormBloomFilter, WindowCueMatrix
from tourlake.llm.frames import fingerprint, to_valid_utf8, saved_stages

# Minimums for selecting a cue: the number of confirmed texts containing it, its log-likelihood ratio against chance,
# and its estimated precision (the share of texts containing it that are toxic).
_LEAST_HITS = 2
_LEAST_EVIDENCE = 5
_LEAST_PURITY = 0.3
# The total weight of a group of unlabelled duplicates is capped at this share of the corpus, or one text if greater.
_MIN_DUPLICATE_GROUP_SHARE = 1e-4
_STEPS = 12
_LEARNING_RATE = 0.2
_MOMENTUM = 0.7
_WEIGHT_DECAY = 0.1
_START_WEIGHT, _START_BELOW_PRIOR = 0.5, 2.0
_FORMS_PER_MERGE = 2_000_000

# Maps margins to the loss against the clean label and its derivative.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over text windows, with one weight per column of ``cues``."""

    cues: FormBloomFilter
    weights: np.ndarray
    bias: float

    def is_cue(self, whole_words: Iterable[str]) -> np.ndarray:
        return self.cues.columns(cues.hash_word_forms(pa.array(whole_words))[:, 0]) >= 0

    def score(self, text: str | Column) -> Column:
        """Score each full text from 0 to 1. Identical texts get exactly the same score.

        A text can be any length that fits in task memory. Null or empty text has no cues and gets the lowest score.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.bias)
            for chunk in words.iter_slices(texts):
                tokenized = cues.tokenize_texts(texts[chunk])
                margins[chunk] += cues.build_window_matrix(tokenized, self.cues).worst(
                    self.weights, len(tokenized.lengths)
                )[0]
            return pa.array(_sigmoid(margins))

        return toxicity(to_valid_utf8(text))


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    *,
    clean: DataFrame | None = None,
    id: str = "doc_id",
    text: str = "text",
    max_confirmed: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model using the ``docs`` whose ``id`` is in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    ``prior`` is the fraction of texts that are toxic. To estimate it from the labels, pass the ids of texts labelled
    ``clean`` instead. At most ``max_confirmed`` positives are sampled, using a seeded hash.

    Exact and near duplicates are detected with MinHash signatures. A labelled duplicate group counts once, as confirmed
    if any member is, with ties broken by smallest id; otherwise every word of a heavily duplicated toxic text would
    become a cue. Unlabelled groups are downweighted so they cannot dominate the fit. Rows that share only an id are
    distinct texts with the same label, and rows with a null id are unlabelled. If there are no confirmed texts or no
    cues, every text scores 0. Other input columns are not read.
    """
    if (prior is None) == (clean is None):
        raise ValueError(
            "Give either the class prior or the clean ids to estimate it from."
        )
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The class prior must lie between 0 and 1.")
    texts = docs.select(
        F.col(id).alias("id"), to_valid_utf8(text).alias("text")
    ).withColumn("key", fingerprint("text"))
    labels = confirmed.select(F.col(id).alias("id"), F.lit(False).alias("clean"))
    if clean is not None:
        labels = labels.union(clean.select(id, F.lit(True)))
    with saved_stages(docs.sparkSession) as save:
        signatures = save(
            texts.select("id", "key", _signatures("text").alias("signatures"))
        )
        labelled = save(_drop_near_duplicates(signatures.join(labels, "id")))
        if prior is None:
            [(prior,)] = labelled.selectExpr(
                "(count_if(NOT clean) + 1) / (count(*) + 2)"
            ).collect()
        sampled = (
            labelled.filter("NOT clean")
            .orderBy(F.xxhash64(F.lit(seed), "id"), "key")
            .limit(max_confirmed)
        )
        positives = save(
            texts.join(F.broadcast(sampled), ["id", "key"], "left_semi")
            .select("text")
            .distinct()
        )
        duplicate_weights = _find_frequent_duplicates(signatures)
        n_positives = positives.count()

        positive_counts = save(
            _count_forms(positives).filter(
                f"form IS NOT NULL AND texts >= {_LEAST_HITS}"
            )
        )
        corpus_counts = save(
            _count_forms(texts, duplicate_weights, _collect_form_set(positive_counts))
        )
        [(total_weight,)] = (
            corpus_counts.filter("form IS NULL")
            .agg(F.zeroifnull(F.sum("texts")))
            .collect()
        )
        cue_filter = _collect_form_set(
            _select_significant_forms(
                positive_counts, corpus_counts, n_positives, total_weight, prior
            )
        )
        if not len(cue_filter.slots):
            return ToxicityModel(cue_filter, np.zeros(0), -np.inf)
        positive_examples = _build_examples(
            positives, cue_filter, clean_share=-prior / n_positives
        )
        examples = save(
            positive_examples.union(
                _build_examples(
                    texts,
                    cue_filter,
                    clean_share=1 / total_weight,
                    copies=duplicate_weights,
                )
            )
        )
        # Fit both losses: the bounded sigmoid loss saturates on hard examples, while the logistic loss emphasises them.
        losses = (sigmoid_loss, log_loss)
        decay = _WEIGHT_DECAY * prior / n_positives
        *weights, bias = minimise_risk(
            examples, len(cue_filter.slots), prior, decay, losses
        ).mean(axis=0)
    return ToxicityModel(cue_filter, np.array(weights), float(bias))


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = _sigmoid(margins)
    return loss, loss * (1 - loss)


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), _sigmoid(margins)


def compute_risk_terms(
    windows: WindowCueMatrix,
    clean_shares: np.ndarray,
    parameters: np.ndarray,
    loss_fn: Loss,
) -> np.ndarray:
    """Return a batch's contribution to the clean and toxic risks, each as the gradient followed by the risk value.

    An unlabelled text has a positive weight in the clean risk. A confirmed text has a negative weight there and a
    positive weight of equal magnitude in the toxic risk. ``parameters`` holds the cue weights followed by the bias.
    """
    max_scores, in_max_window = windows.worst(parameters[:-1], len(clean_shares))
    terms = []
    for sign, sample_weights in ((1, clean_shares), (-1, np.maximum(-clean_shares, 0))):
        losses, margin_grads = loss_fn(sign * (max_scores + parameters[-1]))
        margin_grads = sign * sample_weights * margin_grads
        entry_grads = (
            in_max_window * windows.counts * margin_grads[windows.owners[windows.rows]]
        )
        cue_grads = np.bincount(windows.columns, entry_grads, len(parameters) - 1)
        terms.append(
            np.append(cue_grads, [margin_grads.sum(), sample_weights @ losses])
        )
    return np.array(terms)


def compute_corrected_gradient(terms: np.ndarray) -> np.ndarray:
    """Return the gradient from the risk terms of all texts, reversing the clean-risk part if that risk is negative."""
    clean_terms, toxic_terms = terms
    return np.copysign(1, clean_terms[-1]) * clean_terms[:-1] + toxic_terms[:-1]


def minimise_risk(
    examples: DataFrame,
    n_features: int,
    prior: float,
    decay: float,
    losses: Sequence[Loss],
) -> np.ndarray:
    """Fit parameters for each loss with full-batch Adam. A text without cues never scores above the prior."""
    prior_logit = np.log(prior / (1 - prior))
    parameters = np.tile(
        np.append(np.full(n_features, _START_WEIGHT), prior_logit - _START_BELOW_PRIOR),
        (len(losses), 1),
    )
    lower = np.append(np.zeros(n_features), -np.inf)
    upper = np.append(np.full(n_features, np.inf), prior_logit)
    grad_mean, grad_sq_sum = np.zeros((2, *parameters.shape))
    for step in range(1, _STEPS + 1):
        gradient = np.array(
            [
                compute_corrected_gradient(terms)
                for terms in _sum_risk_terms(examples, parameters, losses)
            ]
        )
        gradient[:, :-1] += decay * parameters[:, :-1]
        grad_mean = _MOMENTUM * grad_mean + (1 - _MOMENTUM) * gradient
        grad_sq_sum = grad_sq_sum + gradient**2
        direction = (
            grad_mean / (1 - _MOMENTUM**step) / (np.sqrt(grad_sq_sum / step) + 1e-8)
        )
        parameters = np.clip(
            parameters - _LEARNING_RATE * (1 - (step - 1) / _STEPS) * direction,
            lower,
            upper,
        )
    return parameters


def _sum_risk_terms(
    examples: DataFrame, parameters: np.ndarray, losses: Sequence[Loss]
) -> np.ndarray:
    """Sum ``compute_risk_terms`` for each loss, first within partitions and then per parameter across partitions."""
    column_names = [
        f"{label}{i}" for i in range(len(losses)) for label in ("clean", "toxic")
    ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(column_names), parameters.shape[1] + 1))
        for batch in batches:
            for row in zip(*batch.columns):
                clean_shares, *windows = (cell.values.to_numpy() for cell in row)
                sums += np.vstack(
                    [
                        compute_risk_terms(
                            WindowCueMatrix(*windows), clean_shares, *args
                        )
                        for args in zip(parameters, losses)
                    ]
                )
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums[:, nonzero_indices]], ["term", *column_names]
        )

    partial_sums = examples.mapInArrow(
        sum_partition,
        ", ".join(["term long", *(f"{name} double" for name in column_names)]),
    )
    term_indices, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("term").sum(*column_names).toArrow().columns
    )
    total = np.zeros((len(column_names), parameters.shape[1] + 1))
    total[:, term_indices] = sums
    return total.reshape(len(losses), 2, -1)


def _signatures(text_col: str) -> Column:
    @F.arrow_udf("array<long>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        minhashes = np.concatenate(
            [
                cues.signatures(cues.tokenize_texts(texts[chunk]))
                for chunk in words.iter_slices(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * cues.NUM_SIGNATURES, minhashes.ravel()
        )

    return compute_minhashes(text_col)


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Keep texts that rank first for a majority of their signatures, ranking confirmed texts before clean ones."""
    by_signature = labelled.withColumn("signature", F.explode("signatures")).groupBy(
        "signature"
    )
    first_rank_counts = (
        by_signature.agg(F.min(F.struct("clean", "id", "key")).alias("text"))
        .groupBy("text")
        .count()
    )
    return first_rank_counts.filter(2 * F.col("count") > cues.NUM_SIGNATURES).select(
        "text.*"
    )


def _find_frequent_duplicates(signatures: DataFrame) -> DuplicateWeights:
    """Collect frequent signatures and the factors that downweight their duplicates.

    Fewer than ``NUM_SIGNATURES / _MIN_DUPLICATE_GROUP_SHARE`` signatures can qualify, regardless of corpus size.
    """
    max_group_weight = max(_MIN_DUPLICATE_GROUP_SHARE * signatures.count(), 1.0)
    counts = (
        signatures.select(F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .count()
    )
    frequent = (
        counts.filter(F.col("count") > max_group_weight).toArrow().sort_by("signature")
    )
    return DuplicateWeights(
        frequent["signature"].to_numpy(),
        max_group_weight / frequent["count"].to_numpy(),
    )


def _iter_weighted_texts(
    batches: Iterator[pa.RecordBatch], copies: DuplicateWeights | None
) -> Iterator[tuple[cues.TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for chunk in words.iter_slices(batch["text"]):
            tokenized = cues.tokenize_texts(batch["text"][chunk])
            yield tokenized, (
                copies.weigh(tokenized) if copies else np.ones(len(tokenized.lengths))
            )


def _count_forms(
    texts: DataFrame,
    copies: DuplicateWeights | None = None,
    form_filter: FormBloomFilter | None = None,
) -> DataFrame:
    """Return each ``form`` with its weighted document frequency, ``texts``. The null form holds the total weight."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
            sums = (
                pa.concat_tables(tables)
                .group_by("form", use_threads=False)
                .aggregate([("texts", "sum")])
            )
            return (
                sums.select(["form", "texts_sum"])
                .rename_columns(["form", "texts"])
                .to_batches()
            )

        partial_counts = []
        for tokenized, weights in _iter_weighted_texts(batches, copies):
            forms, counts = cues.weighted_document_frequencies(
                tokenized, weights, form_filter
            )
            forms = pa.concat_arrays([pa.array(forms), pa.nulls(1, pa.int64())])
            partial_counts.append(
                pa.table({"form": forms, "texts": np.append(counts, weights.sum())})
            )
            if sum(map(len, partial_counts)) > _FORMS_PER_MERGE:
                yield from merge_counts(partial_counts)
                partial_counts = []
        yield from partial_counts and merge_counts(partial_counts)

    counts = texts.select("text").mapInArrow(count_partition, "form long, texts double")
    return counts.groupBy("form").agg(F.sum("texts").alias("texts"))


def _select_significant_forms(
    positive_counts: DataFrame,
    corpus_counts: DataFrame,
    n_positives: int,
    total_weight: float,
    prior: float,
) -> DataFrame:
    """Select forms significantly overrepresented in confirmed texts, using a binomial likelihood-ratio test."""
    if not 0 < n_positives < total_weight:
        return positive_counts.limit(0)
    hits = F.col("hits")
    doc_freq = F.greatest("hits", "texts")
    base_rate = n_positives / total_weight
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(observed / doc_freq / expected_rate))
        for observed, expected_rate in (
            (hits, base_rate),
            (doc_freq - hits, 1 - base_rate),
        )
    )
    meets_min_precision = (
        prior * hits / n_positives >= _LEAST_PURITY * doc_freq / total_weight
    )
    counts = positive_counts.withColumnRenamed("texts", "hits").join(
        corpus_counts, "form"
    )
    return counts.filter(
        meets_min_precision
        & (hits > base_rate * doc_freq)
        & (log_likelihood_ratio >= _LEAST_EVIDENCE)
    )


def _collect_form_set(forms: DataFrame) -> FormBloomFilter:
    bit_mask = " | ".join(
        f"shiftleft(1L, int((form >> {shift}) & 63))" for shift in cues.BIT_SHIFTS
    )
    slots = forms.groupBy(F.pmod("form", 1 << cues.SLOT_BITS).alias("slot")).agg(
        F.expr(f"bit_or({bit_mask})")
    )
    return FormBloomFilter(
        *(column.to_numpy() for column in slots.toArrow().sort_by("slot").columns)
    )


def _build_examples(
    texts: DataFrame,
    cue_filter: FormBloomFilter,
    clean_share: float,
    copies: DuplicateWeights | None = None,
) -> DataFrame:
    """Build one training row per few megabytes of text, holding the texts' clean-risk weights and window matrix."""
    column_names = ["clean_shares", *WindowCueMatrix._fields]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenized, weights in _iter_weighted_texts(batches, copies):
            arrays = (
                clean_share * weights,
                *cues.build_window_matrix(tokenized, cue_filter),
            )
            yield pa.record_batch(
                [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
                column_names,
            )

    schema = ", ".join(
        [
            "clean_shares array<double>",
            *(f"{name} array<long>" for name in WindowCueMatrix._fields),
        ]
    )
    return texts.select("text").mapInArrow(extract_features, schema)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
