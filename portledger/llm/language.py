"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon memberships. Learned transition scores
propagate a language across ambiguous words while still allowing switches, so forward-backward inference also labels
code-switched text. A text's language is the one with the largest expected share of its words.

Training requires only monolingual texts. It takes a bounded sample of passages and splices runs of their words into
synthetic code-switched sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from portledger.llm.batches import buffers_to_binary, binary_to_buffers, map_texts
from portledger.llm.chain_crf import forward_backward, compute_potentials
from portledger.llm.characters import (
    SegmentBatch,
    sum_over_segments,
    ngram_hashes,
    iter_segment_batches,
)

UNDETERMINED = "und"
PASSAGES_PER_LANGUAGE = 800
PASSAGE_CHARACTERS = 500
# Together with feature hashing, this caps the model size at 128 MB.
MAX_LANGUAGES = 256
LEXICON_WORDS = 1000
# Texts are labelled in chains of this many words, far longer than the context that influences a word's label.
CHAIN_WORDS = 256

_FEATURE_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_STEPS_PER_LANGUAGE = 30
_STEP_CHAINS = 64
_TRAINING_CHAIN_WORDS = 48
_MEAN_RUN_WORDS = 24
_LEARNING_RATE = 0.15
_PREDICTION_SCHEMA = "struct<lang: string, score: double, confidence: double>"
_SPANS_SCHEMA = "array<struct<start: long, stop: long, lang: string>>"


class _TokenizedWords(NamedTuple):
    """Dictionary-encoded words (runs of letters) of a segment batch, with offsets. ``distinct`` is in UTF-32."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    per_segment: np.ndarray

    @classmethod
    def of(cls, batch: SegmentBatch) -> _TokenizedWords:
        characters = batch.word_characters()
        in_word = characters != 0
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, stops = edges[0::2], edges[1::2]
        offsets = np.append(0, np.cumsum(stops - starts)) * characters.itemsize
        encoded = buffers_to_binary(characters[in_word], offsets).dictionary_encode()
        per_segment = np.diff(np.searchsorted(starts, batch.bounds))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), starts, stops, per_segment
        )


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    chain_counts = -(-word_counts // CHAIN_WORDS)
    lengths = np.full(chain_counts.sum(), CHAIN_WORDS)
    lengths[np.cumsum(chain_counts)[chain_counts > 0] - 1] = (
        word_counts[chain_counts > 0] - 1
    ) % CHAIN_WORDS + 1
    return lengths


@dataclass
class LanguageModel:
    """CRF language identification model.

    ``lexicon`` holds frequent words. For each one, ``listings`` holds the id of the set of languages that list it.
    """

    languages: list[str]
    lexicon: pa.Array
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``words`` and feature ids, with one entry per feature occurrence."""
        data, offsets = binary_to_buffers(words)
        characters = data.view(np.uint32)
        offsets = offsets // 4
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        remaining_chars = offsets[1:][word_indices] - np.arange(len(characters))
        lexicon_indices = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        pairs = [
            (np.arange(len(words)), np.append(self.listings + 1, 0)[lexicon_indices])
        ]
        for n, hashes in ngram_hashes(characters, _LONGEST_AFFIX):
            buckets = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            eligible_words = np.flatnonzero(np.diff(offsets) >= n)
            # Prefix and suffix features use the two hash buckets after the n-gram's own bucket.
            pairs.append((eligible_words, buckets[offsets[eligible_words]] + 1))
            pairs.append((eligible_words, buckets[offsets[eligible_words + 1] - n] + 2))
            if n <= _LONGEST_NGRAM:
                ngram_starts = np.flatnonzero(remaining_chars >= n)
                pairs.append((word_indices[ngram_starts], buckets[ngram_starts]))
        word_indices, features = map(np.concatenate, zip(*pairs))
        return word_indices, features & (2**_FEATURE_BITS - 1)

    def emissions(self, word_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        return compute_potentials(
            np.column_stack(
                [np.bincount(word_indices, row.take(features)) for row in self.weights]
            )
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        totals = sum_over_segments(texts, self._tally, len(self.languages) + 3)
        expected_counts, (expected_correct, word_counts, segments_with_letters) = (
            totals[:, :-3],
            totals[:, -3:].T,
        )
        has_letter = segments_with_letters > 0
        names = pa.array([*self.languages, UNDETERMINED])
        lang = names.take(
            np.where(has_letter, expected_counts.argmax(axis=1), len(self.languages))
        )
        score, confidence = (
            np.minimum(
                [expected_counts.max(axis=1), expected_correct]
                / word_counts.clip(min=1),
                1,
            )
            * has_letter
        )
        return pa.StructArray.from_arrays(
            [lang, score, confidence], ["lang", "score", "confidence"]
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        for batch in iter_segment_batches(texts):
            words, marginals = self._label(batch)
            labels = marginals.argmax(axis=1)
            text_indices = np.repeat(batch.owners, words.per_segment)
            shifts = np.repeat(
                batch.positions - batch.bounds[:-1] - 1, words.per_segment
            )
            run_starts = np.flatnonzero(
                np.diff(labels, prepend=-1) | np.diff(text_indices, prepend=-1)
            )
            for first, last in zip(
                run_starts, np.append(run_starts[1:], len(labels)) - 1
            ):
                spans = spans_by_text[text_indices[first]]
                lang = self.languages[labels[first]]
                if not spans or spans[-1]["lang"] != lang:
                    spans.append(
                        {"start": words.starts[first] + shifts[first], "lang": lang}
                    )
                spans[-1]["stop"] = words.stops[last] + shifts[last]
        return pa.array(
            spans_by_text,
            pa.list_(
                pa.struct(
                    {"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()}
                )
            ),
        )

    def _label(self, batch: SegmentBatch) -> tuple[_TokenizedWords, np.ndarray]:
        words = _TokenizedWords.of(batch)
        emissions = self.emissions(*self.features(words.distinct)).take(
            words.codes, axis=0
        )
        return (
            words,
            forward_backward(
                emissions, _chain_lengths(words.per_segment), self.transitions
            ).marginals,
        )

    def _tally(self, batch: SegmentBatch) -> np.ndarray:
        """Return per segment: expected words per language, expected correct labels, word count and has-letter flag."""
        words, marginals = self._label(batch)
        segment_indices = np.repeat(np.arange(len(batch.segments)), words.per_segment)
        by_language = np.ascontiguousarray(marginals.T)
        sums = [
            np.bincount(segment_indices, row, len(batch.segments))
            for row in (*by_language, by_language.max(axis=0))
        ]
        has_letter = [any(map(str.isalpha, segment)) for segment in batch.segments]
        return np.column_stack([*sums, words.per_segment, has_letter])


def _build_lexicons(
    words: _TokenizedWords, labels: np.ndarray, num_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect each language's most frequent words. Rare words are excluded to avoid overfitting to the lexicons."""
    lexicons = []
    for language in range(num_languages):
        codes, counts = np.unique(words.codes[labels == language], return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicons.append(codes[most_frequent[counts[most_frequent] >= 3]])
    lexicon_codes = np.unique(np.concatenate(lexicons))
    memberships = np.column_stack([np.isin(lexicon_codes, codes) for codes in lexicons])
    return (
        words.distinct.take(lexicon_codes),
        np.unique(memberships, axis=0, return_inverse=True)[1].ravel(),
    )


def _sample_spliced_positions(
    labels: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample indices into the sorted ``labels`` that form runs of consecutive words, each in a random language."""
    bounds = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
    run_ids = np.cumsum(rng.random(count) < 1 / _MEAN_RUN_WORDS)
    languages = rng.integers(len(bounds) - 1, size=count + 1)[run_ids]
    offsets = rng.integers(len(labels), size=count + 1)[run_ids] + np.arange(count)
    return bounds[languages] + offsets % np.diff(bounds)[languages]


def train_on_passages(passages: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Train with AdaGrad, maximising the conditional likelihood of chains spliced from (language, text) pairs."""
    passages = sorted(
        {passage for passage in passages if any(map(str.isalpha, passage[1]))}
    ) or [(UNDETERMINED, "a")]
    names, texts = zip(*passages)
    languages, language_ids = np.unique(names, return_inverse=True)
    words = _TokenizedWords.of(
        SegmentBatch(list(texts), language_ids, np.zeros_like(language_ids))
    )
    labels = np.repeat(language_ids, words.per_segment)
    num_languages = len(languages)
    parameters = [
        np.zeros((num_languages, 2**_FEATURE_BITS), np.float32),
        np.zeros((num_languages, num_languages), np.float32),
    ]
    model = LanguageModel(
        languages.tolist(), *_build_lexicons(words, labels, num_languages), *parameters
    )

    rng = np.random.default_rng(seed)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    lengths = np.full(_STEP_CHAINS, _TRAINING_CHAIN_WORDS)
    non_initial = np.flatnonzero(np.arange(lengths.sum()) % _TRAINING_CHAIN_WORDS)
    for _ in range(_STEPS_PER_LANGUAGE * num_languages):
        positions = _sample_spliced_positions(labels, lengths.sum(), rng)
        one_hot = np.eye(num_languages, dtype=np.float32)[labels[positions]]
        word_indices, features = model.features(
            words.distinct.take(words.codes[positions])
        )
        posterior = forward_backward(
            model.emissions(word_indices, features), lengths, model.transitions
        )
        gradients = [
            np.array(
                [
                    np.bincount(features, row[word_indices], 2**_FEATURE_BITS)
                    for row in (one_hot - posterior.marginals).T
                ]
            ),
            one_hot[non_initial - 1].T @ one_hot[non_initial]
            - posterior.expected_transitions(model.transitions, non_initial),
        ]
        for param, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            gradient = gradient.astype(np.float32)
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the labelled documents, sampling about ``passages_per_language`` passages per language.

    A passage is ``PASSAGE_CHARACTERS`` characters from a random offset in a random document. The id column is used only
    for sampling. Without training data, the model predicts ``und`` for every text.
    """
    labelled = docs.select(
        col(lang_column).cast("string"), text_column, id_column
    ).toDF("lang", "text", "id")
    counts_df = labelled.dropna(subset="lang").groupBy("lang").count()
    doc_counts = dict(counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return train_on_passages([])
    doc_count = try_element_at(
        map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values()))),
        col("lang"),
    )
    candidates = labelled.withColumn("draw", xxhash64(lit(seed), "id", "text"))
    candidates = candidates.filter(
        isnotnull("text") & (pmod("draw", doc_count) < passages_per_language)
    )
    start = (
        pmod(
            xxhash64("draw"), greatest(length("text") - PASSAGE_CHARACTERS + 1, lit(1))
        )
        + 1
    )
    passage = substring("text", start.cast("int"), lit(PASSAGE_CHARACTERS)).cast(
        "binary"
    )
    sample = (
        candidates.select("draw", "lang", passage)
        .orderBy("draw")
        .limit(2 * passages_per_language * len(doc_counts))
    )
    return train_on_passages(
        [(lang, text.decode(errors="replace")) for _, lang, text in sample.collect()],
        seed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``language`` struct with ``lang``, ``score`` (that language's expected share of words) and ``confidence``.

    Confidence is the expected share of correctly labelled words, so it is also high for unambiguous code-switching.
    Null texts and texts without letters get ``und`` with both values 0. Rows are scored independently, with no shuffle.
    """
    return docs.withColumn(
        "language",
        map_texts(docs.sparkSession, text_column, model.predict, _PREDICTION_SCHEMA),
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the documents whose language confidence exceeds ``min_confidence``, with their columns unchanged."""
    return docs.filter(
        map_texts(
            docs.sparkSession, text_column, model.predict, _PREDICTION_SCHEMA
        ).confidence
        > min_confidence
    )


def with_language_spans(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``language_spans``: runs of words in one ``lang``, as zero-based character ranges [``start``, ``stop``)."""
    return docs.withColumn(
        "language_spans",
        map_texts(docs.sparkSession, text_column, model.spans, _SPANS_SCHEMA),
    )
