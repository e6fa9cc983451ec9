"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled covariance and
the overall variances, which keeps it invertible with few examples or a constant statistic. The Cholesky factors are
inverted once, so a Mahalanobis distance costs one small matrix product.

The texts are read once, to compute the statistics. Fitting aggregates moments over all labelled rows without sampling.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, expr

from portledger.llm.batches import to_list_array, lists_to_matrix, map_column, map_texts
from portledger.llm.characters import CharClass, SegmentBatch, sum_over_segments
from portledger.llm.documents import normalize_binary_labels

POOLING = 0.5
SHRINKAGE = 0.01

_COUNT_NAMES = (
    *(char_class.name.lower() for char_class in CharClass),
    "words",
    "lines",
    "top_word",
    "new_words",
    "new_pairs",
    "new_lines",
)
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "top_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)


def _count_segment_features(portion: SegmentBatch) -> np.ndarray:
    """Return the ``_COUNT_NAMES`` counts for each segment.

    Repetition is measured within a segment, so repetition rates plateau for very long texts.
    """
    char_classes = portion.kinds()
    bounds = portion.bounds
    rows = []
    for segment, start, stop in zip(portion.segments, bounds, bounds[1:]):
        words = segment.lower().split()
        lines = [line for line in segment.splitlines() if line]
        word_counts = Counter(words)
        distinct_counts = (
            len(word_counts),
            len(set(zip(words, words[1:]))),
            len(set(lines)),
        )
        class_counts = np.bincount(
            char_classes[start + 1 : stop], minlength=len(CharClass)
        )
        rows.append(
            [
                *class_counts.tolist(),
                len(words),
                len(lines),
                max(word_counts.values(), default=1) - 1,
                *distinct_counts,
            ]
        )
    return np.array(rows)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    """Compute ``STATISTICS`` with variance-stabilising transforms: log for sizes, arcsine square root for ratios."""
    totals = sum_over_segments(texts, _count_segment_features, len(_COUNT_NAMES))
    counts = dict(zip(_COUNT_NAMES, totals.T))
    words = counts["words"]
    lines = counts["lines"]
    non_space_chars = totals[:, : len(CharClass)].sum(axis=1) - counts["space"]
    sizes = [
        words,
        non_space_chars / np.maximum(words, 1),
        words / np.maximum(lines, 1),
    ]
    ratios = [
        (counts["capital"], counts["capital"] + counts["letter"]),
        (counts["digit"], non_space_chars),
        (counts["punctuation"], non_space_chars),
        (counts["symbol"], non_space_chars),
        (counts["top_word"], words),
        (words - counts["new_words"], words),
        (words - 1 - counts["new_pairs"], words),
        (lines - counts["new_lines"], lines),
    ]
    arcsine_ratios = [
        np.arcsin(np.sqrt(np.clip(count / np.maximum(total, 1), 0, 1)))
        for count, total in ratios
    ]
    return to_list_array(
        np.column_stack([*np.log1p(sizes), *arcsine_ratios]).ravel(),
        np.full(len(texts), len(STATISTICS)),
    )


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``statistics``: the transformed ``STATISTICS`` of each full text. All are 0 for null or empty text."""
    return docs.withColumn(
        "statistics",
        map_texts(docs.sparkSession, text_column, _compute_statistics, "array<double>"),
    )


class _Gaussian(NamedTuple):
    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)


class QualityModel:
    """Two-class Gaussian classifier, built from each class's summed outer products of (1, statistics) with itself."""

    def __init__(
        self,
        moments: np.ndarray,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ):
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
            )
        counts = moments[:, 0, 0]
        self.priors = (counts + 1) / (counts.sum() + 2)
        self.classes: list[_Gaussian] = []
        if counts.all():
            means, covariances = zip(*map(self._mean_and_covariance, moments))
            pooled_cov = np.average(covariances, axis=0, weights=counts)
            variances = np.diag(self._mean_and_covariance(moments.sum(axis=0))[1]).clip(
                min=1e-3
            )
            for mean, class_cov, prior in zip(means, covariances, self.priors):
                covariance = (1 - shrinkage) * (
                    (1 - pooling) * class_cov + pooling * pooled_cov
                ) + shrinkage * np.diag(variances)
                cholesky = np.linalg.cholesky(covariance)
                log_weight = np.log(prior) - np.log(np.diag(cholesky)).sum()
                self.classes.append(
                    _Gaussian(mean, np.linalg.inv(cholesky), log_weight)
                )

    def __call__(self, statistics: pa.Array) -> pa.Array:
        features = lists_to_matrix(statistics)
        scores = self.priors[1]
        if self.classes:
            log_poor, log_good = (
                gaussian.log_density(features) for gaussian in self.classes
            )
            scores = np.exp(-np.logaddexp(0, log_poor - log_good))
        return pa.array(
            np.where(features[:, STATISTICS.index("words")] > 0, scores, 0.0)
        )

    @staticmethod
    def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = moments[0, 1:] / moments[0, 0]
        return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all ``with_statistics`` rows that ``labels`` marks as 1 (good) or 0 (poor)."""
    features = stats_df.select(
        col(id_column).alias("doc_id"), array_prepend("statistics", 1.0).alias("x")
    )
    dim = len(STATISTICS) + 1
    rows, columns = np.triu_indices(dim)
    moment_sums = expr(
        "array({})".format(
            ", ".join(
                f"sum(x[{row}] * x[{column}])" for row, column in zip(rows, columns)
            )
        )
    )
    labelled = features.join(
        normalize_binary_labels(labels, id_column, label_column), "doc_id"
    )
    moments = np.zeros((2, dim, dim))
    for label, totals in labelled.groupBy("label").agg(moment_sums).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = totals
    return QualityModel(moments, pooling, shrinkage)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is good, to the output of ``with_statistics``.

    Null texts and texts without words score 0. If either class had no training examples, all other texts get the
    smoothed prior of the good class, which is 0.5 when there were no labels.
    """
    return stats_df.withColumn(
        "score", map_column(stats_df.sparkSession, col("statistics"), model, "double")
    )
