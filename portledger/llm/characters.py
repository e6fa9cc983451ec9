"""Process texts as code point arrays, in bounded batches so that working memory does not grow with text length."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_CHARACTERS = 2**15
_SEGMENT_BATCH_CHARACTERS = 2**20
# Code points beyond the first four Unicode planes are all private-use, unassigned or invisible.
_TABLE_SIZE = 0x40000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Punctuation common in prose. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»、。，"


class CharClass(IntEnum):
    LETTER = 0
    CAPITAL = 1
    ACCENT = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6


def _classify_character(character: str) -> CharClass:
    if character.isalpha():
        return CharClass.CAPITAL if character.isupper() else CharClass.LETTER
    if character.isspace():
        return CharClass.SPACE
    if character in _PROSE_PUNCTUATION:
        return CharClass.PUNCTUATION
    return {"M": CharClass.ACCENT, "N": CharClass.DIGIT}.get(
        unicodedata.category(character)[0], CharClass.SYMBOL
    )


@cache
def _char_class_table() -> np.ndarray:
    return np.fromiter(map(_classify_character, map(chr, range(_TABLE_SIZE))), np.uint8)


@cache
def _word_character_table() -> np.ndarray:
    table = np.zeros(_TABLE_SIZE, np.uint32)
    word_code_points = np.flatnonzero(_char_class_table() <= CharClass.ACCENT)
    table[word_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in word_code_points.tolist()
    ]
    return table


class SegmentBatch(NamedTuple):
    """A batch of text segments, each with its source text index (``owners``) and offset in it (``positions``)."""

    segments: list[str]
    owners: np.ndarray
    positions: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Segment start offsets in the per-character arrays, plus the end offset. A space precedes each segment."""
        return np.append(0, np.cumsum([len(segment) + 1 for segment in self.segments]))

    def kinds(self) -> np.ndarray:
        return _char_class_table().take(self._code_points(), mode="clip")

    def word_characters(self) -> np.ndarray:
        """Return lowercase code points for letters and accents, and 0 for all other characters."""
        return _word_character_table().take(self._code_points(), mode="clip")

    def _code_points(self) -> np.ndarray:
        return np.frombuffer(
            " ".join(["", *self.segments, ""]).encode("utf-32-le"), np.uint32
        )


def _split_segments(text: str) -> Iterator[tuple[str, int]]:
    start = 0
    while len(text) - start > SEGMENT_CHARACTERS:
        max_stop = start + SEGMENT_CHARACTERS
        last_whitespace = max(
            text.rfind(separator, start + 1, max_stop) for separator in " \n"
        )
        stop = last_whitespace if last_whitespace > 0 else max_stop
        yield text[start:stop], start
        start = stop
    yield text[start:], start


def iter_segment_batches(texts: pa.Array) -> Iterator[SegmentBatch]:
    """Yield batches of segments, splitting long texts at whitespace. Invalid UTF-8 becomes replacement characters."""
    buffer, buffered_chars = [], 0

    def build_batch() -> SegmentBatch:
        segments, text_indices, offsets = zip(*buffer)
        return SegmentBatch(list(segments), np.array(text_indices), np.array(offsets))

    for text_index, text in enumerate(texts.to_pylist()):
        for segment, offset in _split_segments(text.decode(errors="replace")):
            if buffered_chars >= _SEGMENT_BATCH_CHARACTERS:
                yield build_batch()
                buffer, buffered_chars = [], 0
            buffer.append((segment, text_index, offset))
            buffered_chars += len(segment)
    if buffer:
        yield build_batch()


def sum_over_segments(
    texts: pa.Array, metric_fn: Callable[[SegmentBatch], np.ndarray], num_metrics: int
) -> np.ndarray:
    """Sum, for each text, the ``num_metrics`` values that ``metric_fn`` returns per segment."""
    totals = np.zeros((len(texts), num_metrics))
    for batch in iter_segment_batches(texts):
        text_indices, group_starts = np.unique(batch.owners, return_index=True)
        totals[text_indices] += np.add.reduceat(metric_fn(batch), group_starts)
    return totals


def ngram_hashes(
    characters: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, hashes)`` of the n-grams at every position, for n up to ``max_n``. The high bits are best mixed."""
    hashes = np.full(len(characters), _HASH_MULTIPLIER)
    for n in range(1, max_n + 1):
        last_chars = characters[n - 1 :]
        hashes = hashes[: len(last_chars)] + last_chars
        hashes *= _HASH_MULTIPLIER
        yield n, hashes
