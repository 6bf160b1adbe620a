"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P(n) = w(n, bucket) * count(n-gram) / count(context) + (1 - w(n, bucket)) * P(n - 1)

P(0) is uniform over the vocabulary plus one unknown token. The bucket is the binary order of magnitude of the context
count, and an unseen context has weight 0. The weights are tuned on a tenth of the training texts by leave-one-out:
each text is excluded from the counts while it is predicted, and expectation-maximisation fits one order at a time.
Every n-gram in the corpus is counted without pruning, and no count table is collected or broadcast.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tourlake.llm import words
from tourlake.llm.chunks import (
    Chunk,
    count_keys,
    count_distinct_keys,
    save_chunks,
    to_chunks,
    map_with_counts,
)
from tourlake.llm.frames import saved_stages
from tourlake.scratch import truncate_lineage

_NUM_BUCKETS = 64
_TUNING_FOLDS = 10
# Held-out events are binned by log likelihood ratio, with this many histogram bins per doubling.
_CELLS_PER_DOUBLING = 8
_EM_STEPS = 500
# Additive smoothing constant for the unigram baseline.
_PSEUDO_COUNT = 0.1

# For each order, the count of the n-gram that ends at each token and the count of its context.
CountsByOrder = list[tuple[np.ndarray, np.ndarray]]


class ScoredCorpus(NamedTuple):
    """Document scores and the learned interpolation weights (one row per order, one column per bucket)."""

    scores: DataFrame
    weights: np.ndarray


def score_corpus(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    id: str = "doc_id",
    text: str = "text",
    order: int = 3,
) -> ScoredCorpus:
    """Train on the rows where ``held_out`` is not true, and score all rows.

    A-Z is lower-cased and words are split on ASCII whitespace. An end token is appended to each text, so a null or
    empty text has only that token. ``scores`` has one row per input row, with duplicate rows counted separately: its
    ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-0.1 unigram baseline) and ``score`` (log10 probability under the model). Other input
    columns are not read. With no training data, every token is unknown and both scores are 0. Texts are never
    truncated, and their length is limited only by task memory.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    is_training = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), is_training.alias("trains")
    )
    is_tuning = F.expr(f"trains AND pmod(xxhash64(text), {_TUNING_FOLDS}) = 0")
    with saved_stages(docs.sparkSession) as save:
        passthrough = {"id": F.col("id"), "trains": F.col("trains")}
        tuning_chunks = to_chunks(
            texts.filter(is_tuning), "text", **passthrough
        ).withColumn("tunes", F.lit(True))
        other_chunks = to_chunks(
            texts.filter(~is_tuning), "text", **passthrough
        ).withColumn("tunes", F.lit(False))
        chunks = save_chunks(other_chunks.unionByName(tuning_chunks), save)
        # The highest order has the largest shuffle, so count it before the other count tables use up disk space.
        count_tables = [
            count_keys(chunks, _make_ngram_counter(n), save)
            for n in range(order, 0, -1)
        ][::-1]
        totals = _CorpusTotals(
            *_training_size(chunks), vocabulary=count_distinct_keys(count_tables[0])
        )
        events = save(
            _leave_one_out_events(chunks.filter("tunes"), count_tables, totals)
        )
        weights = np.zeros((0, _NUM_BUCKETS))
        for _ in range(order):
            weights = np.vstack(
                [
                    weights,
                    fit_weights(*_aggregate_held_out_counts(events, weights, totals)),
                ]
            )
        scores = _score_chunks(chunks, count_tables, weights, totals).withColumnRenamed(
            "id", id
        )
        return ScoredCorpus(truncate_lineage(scores), weights)


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit one order's per-bucket interpolation weights by expectation-maximisation.

    Entry i represents ``event_counts[i]`` held-out tokens in ``buckets[i]`` that are ``ratios[i]`` times as likely
    under this order as under the lower orders. A pseudo-count of 0.5 per component keeps weights within (0, 1) and
    gives empty buckets a weight of 1/2. Bucket 0 (unseen contexts) always has weight 0.
    """
    weights = np.full(_NUM_BUCKETS, 0.5)
    bucket_totals = np.bincount(buckets, event_counts, _NUM_BUCKETS)
    for _ in range(_EM_STEPS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            event_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights = (expected_counts + 0.5) / (bucket_totals + 1)
    weights[0] = 0
    return weights


class _CorpusTotals(NamedTuple):
    texts: int
    tokens: int
    vocabulary: int


def _append_end_tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.insert(chunk.tokens, np.cumsum(chunk.lengths), words.END),
        chunk.lengths + 1,
    )


def _training_mask(chunk: Chunk) -> np.ndarray:
    return chunk.rows.field("trains").to_numpy(zero_copy_only=False)


def _make_ngram_counter(n: int):
    def count_ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        tokens, lengths = _append_end_tokens(chunk)
        ngrams, ngram_indices = np.unique(
            words.hash_ngrams(tokens, lengths, n), return_inverse=True
        )
        return ngrams, np.bincount(
            ngram_indices[np.repeat(_training_mask(chunk), lengths)],
            minlength=len(ngrams),
        )

    return count_ngrams


def _training_size(chunks: DataFrame) -> tuple[int, int]:
    training_docs = chunks.selectExpr(
        "inline(arrays_zip(rows.trains, lengths)) AS (trains, length)"
    ).filter("trains")
    return training_docs.selectExpr("count(*)", "coalesce(sum(length + 1), 0)").first()


def _lookup_ngram_counts(
    chunk: Chunk, counts: Sequence[np.ndarray], totals: _CorpusTotals, deleted: bool
) -> CountsByOrder:
    """Look up each token's n-gram and context counts. If ``deleted``, subtract each text's own counts (leave-one-out).

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at the previous token.
    """
    tokens, lengths = _append_end_tokens(chunk)
    counts_by_order = []
    context_counts = np.repeat(totals.tokens - deleted * lengths, lengths)
    for n, corpus_counts in enumerate(counts, 1):
        _, ngram_indices = np.unique(
            words.hash_ngrams(tokens, lengths, n), return_inverse=True
        )
        ngram_counts = corpus_counts[ngram_indices]
        if deleted:
            _, pair_indices, in_doc_counts = np.unique(
                words.owners(lengths) << 32 | ngram_indices,
                return_inverse=True,
                return_counts=True,
            )
            ngram_counts = ngram_counts - in_doc_counts[pair_indices]
        counts_by_order.append((ngram_counts, context_counts))
        context_counts = words.previous(ngram_counts, lengths, totals.texts - deleted)
    return counts_by_order


def _compute_mle_estimates(
    counts_by_order: CountsByOrder,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood estimate and context bucket for each order and token."""
    estimates = [
        counts / np.maximum(context_counts, np.maximum(counts, 1))
        for counts, context_counts in counts_by_order
    ]
    return np.array(estimates), np.array(
        [np.frexp(context_counts)[1] for _, context_counts in counts_by_order], np.uint8
    )


def _interpolate(
    estimates: np.ndarray,
    buckets: np.ndarray,
    weights: np.ndarray,
    totals: _CorpusTotals,
) -> np.ndarray:
    """Return each token's probability, interpolated over the orders that have ``weights``."""
    probabilities = np.full(estimates.shape[1], 1 / (totals.vocabulary + 1))
    for order_weights, estimate, bucket in zip(weights, estimates, buckets):
        probabilities += order_weights[bucket] * (estimate - probabilities)
    return probabilities


def _leave_one_out_events(
    chunks: DataFrame, count_tables: Sequence[DataFrame], totals: _CorpusTotals
) -> DataFrame:
    def compute_events(chunk: Chunk, counts: list[np.ndarray]) -> pa.Table:
        estimates, buckets = _compute_mle_estimates(
            _lookup_ngram_counts(chunk, counts, totals, deleted=True)
        )
        return pa.table(
            {
                "tokens": [estimates.shape[1]],
                "estimates": [estimates.astype(np.float32).tobytes()],
                "buckets": [buckets.tobytes()],
            }
        )

    return map_with_counts(
        chunks,
        count_tables,
        compute_events,
        "tokens long, estimates binary, buckets binary",
    )


def _aggregate_held_out_counts(
    events: DataFrame, weights: np.ndarray, totals: _CorpusTotals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin the held-out events for the next order to fit, and return each bin's bucket, mean ratio and event count.

    Ratios are doubles, which limits each bucket to thousands of bins regardless of corpus size.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            estimates, buckets = (
                np.frombuffer(row[name].as_py(), dtype).reshape(
                    -1, row["tokens"].as_py()
                )
                for name, dtype in (("estimates", np.float32), ("buckets", np.uint8))
            )
            ratios = estimates[len(weights)] / _interpolate(
                estimates, buckets, weights, totals
            )
            bins = np.floor(
                np.log2(np.maximum(ratios, 1e-300)) * _CELLS_PER_DOUBLING
            ).astype(np.int64)
            bins, bin_indices, bin_counts = np.unique(
                bins * _NUM_BUCKETS + buckets[len(weights)],
                return_inverse=True,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "cell": bins,
                    "ratios": np.bincount(bin_indices, ratios),
                    "events": bin_counts,
                }
            )

    histogram = (
        events.mapInArrow(build_histograms, "cell long, ratios double, events long")
        .groupBy("cell")
        .sum("ratios", "events")
    )
    bin_ids, ratio_sums, event_counts = (
        np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    return (
        bin_ids.astype(np.int64) % _NUM_BUCKETS,
        ratio_sums / event_counts,
        event_counts,
    )


def _score_chunks(
    chunks: DataFrame,
    count_tables: Sequence[DataFrame],
    weights: np.ndarray,
    totals: _CorpusTotals,
) -> DataFrame:
    def score_chunk(chunk: Chunk, counts: list[np.ndarray]) -> pa.Table:
        counts_by_order = _lookup_ngram_counts(chunk, counts, totals, deleted=False)
        lengths, (unigram_counts, _) = chunk.lengths + 1, counts_by_order[0]
        starts = words.offsets(lengths)[:-1]
        baseline_probs = (unigram_counts + _PSEUDO_COUNT) / (
            totals.tokens + _PSEUDO_COUNT * (totals.vocabulary + 1)
        )
        return pa.table(
            {
                "id": chunk.rows.field("id"),
                "held_out": ~_training_mask(chunk),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(lengths), totals.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), starts),
                "score": np.add.reduceat(
                    np.log10(
                        _interpolate(
                            *_compute_mle_estimates(counts_by_order), weights, totals
                        )
                    ),
                    starts,
                ),
            }
        )

    metrics_ddl = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = StructType(
        [
            chunks.schema["rows"].dataType.elementType["id"],
            *StructType.fromDDL(metrics_ddl),
        ]
    )
    return map_with_counts(chunks, count_tables, score_chunk, schema)
