"""Split texts at boundaries that no token can cross, and cache results per distinct piece.

A safe boundary lies before a separator (*gap*), such as a space, that follows a non-whitespace character. Tokenizers
that pre-tokenize into words never merge across it, so a text can be tokenized piece by piece. Most pieces occur often,
which makes caching effective.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa

from portledger.llm.batches import buffers_to_binary, binary_to_buffers

MAX_CACHE_BYTES = 64 * 2**20
_ENTRY_OVERHEAD_BYTES = 160
# UTF-8 encodings (two or three bytes) of the non-ASCII whitespace characters, packed as integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(c.encode(), "big")
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``). Executors need no access."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def find_safe_boundaries(data: np.ndarray, gaps: bytes = b" ") -> np.ndarray:
    """Return the byte offsets of all safe boundaries in UTF-8 data. ``gaps`` is the ASCII whitespace to split before."""
    spaces = (
        np.flatnonzero(
            np.isin(data[1:], np.frombuffer(gaps, np.uint8), kind="sort")
            & (data[:-1] > ord(" "))
        )
        + 1
    )
    after_multibyte = np.flatnonzero(data[spaces - 1] >= 0x80)
    prev_bytes = sum(
        data[spaces[after_multibyte] - 1 - i].astype(np.uint32) << 8 * i
        for i in range(3)
    )
    return np.delete(
        spaces,
        after_multibyte[
            np.isin(prev_bytes, _MULTIBYTE_SPACES)
            | np.isin(prev_bytes & 0xFFFF, _MULTIBYTE_SPACES)
        ],
    )


def split_into_pieces(
    texts: pa.Array, word_ends: bytes = b"", gaps: bytes = b" "
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-empty pieces. Return the flattened pieces and the offsets that delimit each text's pieces.

    ``word_ends`` adds split points: ASCII symbols that the tokenizer never merges with a preceding letter.
    """
    data, text_offsets = binary_to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[find_safe_boundaries(data, gaps)] = True
    for delimiter in word_ends:
        is_boundary[1:-1] |= (
            (data[1:] == delimiter) & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        )
    piece_offsets = np.flatnonzero(is_boundary)
    return buffers_to_binary(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def join_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary pieces between consecutive offsets. Inverse of ``split_into_pieces``."""
    data, piece_offsets = binary_to_buffers(pieces)
    return buffers_to_binary(data, piece_offsets[offsets]).cast(pa.binary())


class PieceCache:
    """Memoizes ``compute`` per piece. The cache is cleared once its estimated size exceeds ``limit`` bytes."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], list],
        result_type: pa.DataType,
        limit: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._result_type = result_type
        self._limit = limit
        self._known: dict[bytes, object] = {}
        self._size = 0

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each piece. ``compute`` receives only the cache misses, sorted and deduplicated."""
        if self._size > self._limit:
            self._known, self._size = {}, 0
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        misses = sorted(filterfalse(self._known.__contains__, distinct))
        self._known.update(zip(misses, self._compute(misses)))
        self._size += _ENTRY_OVERHEAD_BYTES * len(misses) + 3 * sum(map(len, misses))
        return pa.array(list(map(self._known.get, distinct)), self._result_type).take(
            encoded.indices
        )
