"""Toxicity scoring with a linear classifier over character n-grams and naive Bayes scaling (Wang and Manning, 2012).

Each feature is an n-gram's term weight in a text, multiplied by its log-count ratio between toxic and clean texts.
This scaling makes the logistic regression regularise discriminative n-grams weakly and all others strongly.

Training uses a bounded sample of the labelled texts. Spark counts their n-grams and selects the most discriminative,
so only one value per example and feature is collected to the driver. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, inline, ln, when, xxhash64

from portledger.llm.batches import to_list_array, binary_to_buffers, map_texts
from portledger.llm.characters import SegmentBatch, ngram_hashes, iter_segment_batches
from portledger.llm.documents import normalize_binary_labels, utf8_bytes
from portledger.sources.scratch import save

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 7
EXAMPLES_PER_CLASS = 4000
MAX_FEATURES = 1024
L2_PENALTY = 0.3
# Minimum G statistic for an n-gram to be selected as a feature. The probability of reaching it by chance is below 1%.
_MIN_G_STATISTIC = 6.0
_SHORT_TEXT_BYTES = 1000
_SAMPLE_TASKS = 16
_FILTER_SHIFT = np.uint64(46)


def _iter_word_ngrams(batch: SegmentBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at each position and a mask of the n-grams that stay within one word.

    A word includes the separators on either side of it.
    """
    characters = batch.word_characters()
    in_word = characters != 0
    is_valid = np.ones(len(characters), bool)
    for n, hashes in ngram_hashes(characters, LONGEST_NGRAM):
        if n >= 3:
            is_valid = is_valid[: len(hashes)] & in_word[n - 2 :][: len(hashes)]
        if n >= SHORTEST_NGRAM:
            yield hashes, is_valid


def _term_weight(counts: np.ndarray, text_bytes: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency, normalised by length because long texts contain many n-grams by chance."""
    return np.log1p(counts / np.sqrt(1 + text_bytes / _SHORT_TEXT_BYTES))


def _compute_term_weights(texts: pa.Array) -> pa.Array:
    """Return each text's distinct ``ngram`` hashes with their term weights, capped at 1 and in ``thousandths``."""
    ngrams = [np.empty(0, np.uint64)] * len(texts)
    counts = [np.empty(0)] * len(texts)
    for batch in iter_segment_batches(texts):
        hashes_by_length, bounds = list(_iter_word_ngrams(batch)), batch.bounds
        for text_idx, start, stop in zip(batch.owners, bounds, bounds[1:]):
            new_hashes = np.concatenate(
                [
                    hashes[start:stop][valid[start:stop]]
                    for hashes, valid in hashes_by_length
                ]
            )
            ngrams[text_idx], inverse = np.unique(
                np.append(ngrams[text_idx], new_hashes), return_inverse=True
            )
            counts[text_idx] = np.bincount(
                inverse, np.append(counts[text_idx], np.ones(len(new_hashes)))
            )
    sizes = list(map(len, ngrams))
    term_weights = _term_weight(
        np.concatenate(counts), np.repeat(pc.binary_length(texts), sizes)
    )
    # Use integer thousandths so that sums do not depend on aggregation order.
    columns = [
        np.concatenate(ngrams).view(np.int64),
        (1000 * term_weights.clip(max=1)).astype(np.int32),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["ngram", "thousandths"]), sizes
    )


@dataclass
class _NgramVocabulary:
    """The model's n-gram vocabulary, stored as sorted hashes."""

    ngrams: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros((len(texts), len(self.ngrams)))
        for batch in iter_segment_batches(texts):
            bounds = batch.bounds
            for hashes, _ in _iter_word_ngrams(batch):
                positions = np.flatnonzero(
                    self._may_hold.take((hashes >> _FILTER_SHIFT).view(np.int64))
                )
                feature_ids = np.searchsorted(self.ngrams, hashes[positions]) % max(
                    len(self.ngrams), 1
                )
                in_vocab = self.ngrams[feature_ids] == hashes[positions]
                segments = (
                    np.searchsorted(bounds, positions[in_vocab], side="right") - 1
                )
                np.add.at(
                    counts.ravel(),
                    batch.owners[segments] * len(self.ngrams) + feature_ids[in_vocab],
                    1.0,
                )
        return _term_weight(counts, pc.binary_length(texts).to_numpy()[:, None])

    def packed(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in self.strengths(texts).astype(np.float16)],
            pa.binary(),
        )

    @cached_property
    def _may_hold(self) -> np.ndarray:
        """A small prefilter indexed by leading hash bits, which rejects nearly all out-of-vocabulary n-grams."""
        table = np.zeros(2 ** (64 - int(_FILTER_SHIFT)), bool)
        table[self.ngrams >> _FILTER_SHIFT] = True
        return table


@dataclass
class ToxicityModel:
    """A fitted toxicity classifier. ``weights`` are the regression coefficients times the log-count ratios."""

    features: _NgramVocabulary
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                (self.features.strengths(texts) * self.weights).sum(axis=1) + self.bias
            )
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and bias by Newton's method, with a backtracking line search on the L2-penalised loss."""
    inputs = np.column_stack([features, np.ones(len(labels))])
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + 0.5 * penalties @ weights**2

    weights = np.zeros(len(penalties))
    for _ in range(50):
        predicted = _sigmoid(inputs @ weights)
        gradient = (predicted - labels) @ inputs + penalties * weights
        scaled = inputs * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        if step @ gradient < 1e-4:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def _g_statistic(num_toxic: int, num_clean: int) -> Column:
    """Return an n-gram's G statistic, using its summed ``toxic`` and ``clean`` term weights as document counts."""
    total = num_toxic + num_clean
    doc_freq = col("toxic") + col("clean")
    cells = [
        (observed, marginal * class_size / max(total, 1))
        for name, class_size in (("toxic", num_toxic), ("clean", num_clean))
        for observed, marginal in (
            (col(name), doc_freq),
            (class_size - col(name), total - doc_freq),
        )
    ]
    return 2 * sum(
        when(observed > 0, observed * ln(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )


def _select_toxic_ngrams(
    sample: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[_NgramVocabulary, np.ndarray]:
    """Return the n-grams most significantly over-represented in toxic texts, and their log-count ratios.

    N-grams associated with clean text are excluded, because clean content should not offset toxic content.
    """
    ngrams = map_texts(
        sample.sparkSession,
        "text",
        _compute_term_weights,
        "array<struct<ngram: long, thousandths: int>>",
    )
    counts = (
        sample.withColumn("ngrams", ngrams)
        .select("label", inline("ngrams"))
        .groupBy("ngram")
        .agg(
            expr("sum(label * thousandths) / 1000 AS toxic"),
            expr("sum((1 - label) * thousandths) / 1000 AS clean"),
        )
    )
    smoothing = 1 / max(num_toxic + num_clean, 1)
    toxic_rate = col("toxic") / max(num_toxic, 1) + smoothing
    clean_rate = col("clean") / max(num_clean, 1) + smoothing
    scored = counts.select(
        "ngram", ln(toxic_rate / clean_rate), _g_statistic(num_toxic, num_clean)
    )
    scored = scored.toDF("ngram", "ratio", "evidence").filter(
        f"ratio > 0 AND evidence >= {_MIN_G_STATISTIC}"
    )
    top_ngrams = scored.orderBy(desc("evidence"), "ngram").limit(max_features).toArrow()
    hashes = top_ngrams["ngram"].to_numpy().view(np.uint64)
    return (
        _NgramVocabulary(np.sort(hashes)),
        top_ngrams["ratio"].to_numpy()[np.argsort(hashes)],
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_features: int = MAX_FEATURES,
    penalty: float = L2_PENALTY,
) -> ToxicityModel:
    """Fit the model on whole texts, using up to ``examples_per_class`` ids from each class (1 and 0) in ``labels``.

    Ids are sampled by hash, and duplicate ids are resolved by keeping the text that sorts first. The sample does
    not reflect how common toxic texts are, so scores assume equal class priors. With no labels, every text
    scores 0.5.
    """
    binary_labels = normalize_binary_labels(labels, id_column, label_column)
    toxic, clean = (
        binary_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for label in (1, 0)
    )
    texts = docs.select(
        col(id_column).alias("doc_id"), utf8_bytes(text_column).alias("text")
    )
    sample = texts.join(broadcast(toxic.union(clean)), "doc_id").groupBy(
        "doc_id", "label"
    )
    sample = save(sample.agg(F.min("text").alias("text")).repartition(_SAMPLE_TASKS))

    num_toxic, num_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    vocabulary, ratios = _select_toxic_ngrams(
        sample, num_toxic, num_clean, max_features
    )
    packed = map_texts(docs.sparkSession, "text", vocabulary.packed, "binary")
    examples = (
        sample.select("doc_id", "label", packed.alias("packed"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_weights = (
        binary_to_buffers(examples["packed"].combine_chunks())[0]
        .view(np.float16)
        .reshape(len(examples), len(ratios))
    )
    coefficients, bias = _fit_logistic_regression(
        term_weights * ratios, examples["label"].to_numpy(), penalty
    )
    return ToxicityModel(
        vocabulary,
        coefficients * ratios,
        bias + np.log((num_clean + 1) / (num_toxic + 1)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic. Case, digits and punctuation are ignored.

    A null or empty text gets the same score as any other text with no matching features.
    """
    return docs.withColumn(
        "score", map_texts(docs.sparkSession, text_column, model, "double")
    )
