"""Document quality classifier: kernel ridge regression on text statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to one system of
normal equations whose size is independent of the data: each partition computes partial sums, and Spark aggregates
them. Calibration uses each example's exact leave-one-out score, so all labelled rows can be used for both training
and calibration without label leakage. No step samples the data.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import to_valid_utf8, saved_stages

_PUNCTUATION = ",;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "exclamations": "!?",
    "punctuation": _PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION + ".!?"))),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)
STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_lines",
    "unfinished_lines",
    *_BYTE_CLASSES,
)

# Number of bins for leave-one-out scores between 0 and 1. The same number is used on each side of that range.
_CALIBRATION_STEPS = 200
_ROWS_PER_BATCH = 2048


def document_statistics(text: str | Column) -> Column:
    """Compute ``STATISTICS`` over each full text, which must fit in task memory. Null text is treated as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_statistics(value.as_py()) for value in texts],
            pa.list_(pa.float64()),
        )

    return statistics(to_valid_utf8(text).cast("binary"))


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Return log word count, log word length, byte entropy and the ratios, square-rooted to spread out small values."""
    words = text.split()
    lines = [line.strip() for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero = byte_freqs[byte_freqs > 0]
    ratios = [
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        *_BYTE_CLASS_MATRIX @ byte_freqs,
    ]
    return np.array(
        [
            *np.log1p([len(words), len(text) / n_words]),
            -nonzero @ np.log2(nonzero),
            *np.sqrt(ratios),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant feature for the intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, n_freqs: int, seed: int
    ) -> "FourierFeatures":
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), n_freqs))
            / length_scales[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            phases.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])

    def of_column(self, statistics: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, feature matrix) pairs for an Arrow column, in batches of bounded size."""
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        for start in range(0, len(matrix), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            yield row_slice, self(matrix[row_slice])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: str | Column) -> Column:
        """Return the probability of label 1 for a column produced by ``document_statistics``."""

        @F.arrow_udf("double")
        def probability(column: pa.Array) -> pa.Array:
            raw_scores = np.zeros(len(column))
            for row_slice, features in self.features.of_column(column):
                raw_scores[row_slice] = features @ self.weights
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return probability(statistics)


def fit_quality_model(
    examples: DataFrame,
    *,
    statistics: str = "statistics",
    label: str = "label",
    waves: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows with non-null ``statistics`` and a ``label`` of 0 or 1. Other rows and columns are ignored.

    ``waves`` is the number of random frequencies. The kernel length scale is ``bandwidth`` times the typical distance
    of an example from the mean, in standard deviations. Rows are not deduplicated. Examples with tied ridge scores are
    calibrated together, to their positive rate. With only one class, every score is on that class's side of 0.5; with
    no examples, every score is 0.5.
    """
    if waves < 1 or min(bandwidth, ridge) <= 0:
        raise ValueError("Waves, bandwidth and ridge must be positive.")
    inputs = examples.select(
        F.col(statistics).alias("statistics"),
        F.col(label).cast("double").alias("label"),
    )
    with saved_stages(examples.sparkSession) as checkpoint:
        labelled = checkpoint(
            inputs.filter("statistics IS NOT NULL AND label IN (0, 1)")
        )
        mean, stddev = _moments(labelled)
        feature_map = FourierFeatures.draw(
            mean, stddev * bandwidth * np.sqrt(len(mean)), waves, seed
        )
        equations = _compute_normal_equations(labelled, feature_map, size=2 * waves + 1)
        # Avoid `inv`: its LU routine can deadlock in OpenBLAS after a fork, and starting Spark forks the process.
        inverse = np.linalg.pinv(
            equations[:, :-1] + ridge * np.eye(len(equations)), hermitian=True
        )
        weights = inverse @ equations[:, -1]
        return QualityModel(
            feature_map,
            weights,
            *isotonic(
                *_leave_one_out_score_counts(labelled, feature_map, weights, inverse)
            ),
        )


def isotonic(
    scores: np.ndarray, positives: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing step function to the positive rates at ascending scores, using pool adjacent violators."""
    pools = []
    for score, n_positive, size in zip(scores, positives, sizes):
        min_score = score
        while pools and pools[-1][2] * size >= n_positive * pools[-1][3]:
            min_score, _, prev_positive, prev_size = pools.pop()
            n_positive = n_positive + prev_positive
            size = size + prev_size
        pools.append((min_score, score, n_positive, size))
    pools = np.array(pools or [(0, 0, 1, 2)], float)
    return pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2)


def _moments(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation. Constant statistics get a standard deviation of 1."""
    columns = [f"statistics[{index}]" for index in range(len(STATISTICS))]
    summary = labelled.selectExpr(
        *(
            f"coalesce({agg}({name}), 0)"
            for agg in ("avg", "stddev_pop")
            for name in columns
        )
    )
    mean, stddev = np.array(summary.first()).reshape(2, -1)
    return mean, np.where(stddev > 1e-9, stddev, 1)


def _compute_normal_equations(
    labelled: DataFrame, feature_map: FourierFeatures, size: int
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] by summing within partitions, then merging the sums by matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            for row_slice, features in feature_map.of_column(batch["statistics"]):
                sums += features.T @ np.column_stack(
                    [features, batch["label"][row_slice].to_numpy()]
                )
        if sums.any():
            yield pa.record_batch({"equation": np.arange(size), "terms": list(sums)})

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms = sum(
            batch["terms"].flatten().to_numpy().reshape(-1, size + 1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"equation": [key[0].as_py()], "terms": [terms]})

    schema = "equation long, terms array<double>"
    equations = np.zeros((size, size + 1))
    partial_sums = labelled.mapInArrow(sum_partition, schema)
    for index, terms in (
        partial_sums.groupBy("equation").applyInArrow(merge_sums, schema).collect()
    ):
        equations[index] = terms
    return equations


def _leave_one_out_score_counts(
    labelled: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Bin the leave-one-out scores and return the bins in ascending order, with their positive and total counts."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, features in feature_map.of_column(batch["statistics"]):
                labels = batch["label"][row_slice].to_numpy()
                leverage = np.sum(features @ inverse * features, axis=1)
                scores = (features @ weights - leverage * labels) / (1 - leverage)
                yield pa.record_batch({"score": scores, "label": labels})

    score_bin = F.expr(
        f"round(least(greatest(score, -1), 2) * {_CALIBRATION_STEPS}) / {_CALIBRATION_STEPS}"
    )
    counts = (
        labelled.mapInArrow(score_partition, "score double, label double")
        .groupBy(score_bin)
        .agg(F.sum("label"), F.count("*"))
    )
    return np.array(sorted(counts.collect())).reshape(-1, 3).T
