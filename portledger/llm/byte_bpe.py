"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens re-encodes to the same
pair. Each byte prefix therefore has exactly one valid last token: the suffix token that is compatible with the last
token of the preceding prefix. Storing that token for every prefix means an encoding can be recovered by backtracking,
appending a byte takes one step, and an edit does not invalidate any earlier entries.

Token ids are packed into one binary value as little-endian unsigned 32-bit integers, the format training loaders read.
"""

from __future__ import annotations

import base64
import math
import struct
import sys
from collections.abc import Mapping
from functools import cache, cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Regex
from tokenizers.normalizers import Replace

from portledger.llm.batches import binary_to_buffers, map_column, map_texts
from portledger.llm.documents import utf8_bytes
from portledger.llm.pieces import (
    PieceCache,
    split_into_pieces,
    join_pieces,
    find_safe_boundaries,
)

# Pre-tokenization pattern of the 50k vocabularies: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
_STEP_CACHE_SIZE = 2**16
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"


class Vocabulary:
    """A BPE vocabulary holding token ranks and the merge pair that produces each token.

    A match of ``pattern`` must not extend from other characters into a space, or from a letter into a period or comma.
    The common pre-tokenization patterns satisfy this.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = dict(ranks), pattern
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            if len(token) > 1:
                self._halves[rank] = pair = self._last_merge(token, rank)
                self._merges[pair] = rank

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a .tiktoken file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes the merges at the token boundary in reverse order and checks that no merge across the boundary would
        have taken priority at any step. Between merges of equal rank, the leftmost takes priority.
        """
        merge_pairs, rank_limit = self._halves, math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            pair = self.ranks.get(token[:split_index], rank), self.ranks.get(
                token[split_index:], rank
            )
            if max(pair) < rank and self.may_follow(*pair):
                return pair
        raise ValueError(f"{token!r} is not a merge of two tokens of lower rank")


class PrefixTable:
    """An incrementally updated table of the last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = b""
        self._ranks = vocabulary.ranks
        self._token_starts = {
            token[:stop] for token in self._ranks for stop in range(1, len(token) + 1)
        }
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(vocabulary.may_follow)
        self._step = lru_cache(_STEP_CACHE_SIZE)(self._endings)
        # One entry per prefix: (last token, token length, longest suffix that is a prefix of some token).
        self._entries: list[tuple[int, int, bytes]] = [(-1, 0, b"")]

    def append(self, new_bytes: bytes) -> None:
        entries = self._entries
        step = self._step
        may_follow = self._may_follow
        suffix = entries[-1][2]
        for stop, byte in enumerate(new_bytes, len(entries)):
            suffix, candidates = step(suffix, byte)
            for entry in candidates:
                start = stop - entry[1]
                if not start or may_follow(entries[start][0], entry[0]):
                    entries.append(entry)
                    break
        self.data += new_bytes

    def rewrite(self, data: bytes) -> None:
        """Replace the data, recomputing only the entries after the common prefix."""
        common_prefix_length = 0
        for old_byte, new_byte in zip(self.data, data):
            if old_byte != new_byte:
                break
            common_prefix_length += 1
        del self._entries[common_prefix_length + 1 :]
        self.data = data[:common_prefix_length]
        self.append(data[common_prefix_length:])

    def tokens(self, length: int | None = None) -> list[int]:
        """Return the token ids for the data, or for its first ``length`` bytes."""
        tokens = []
        stop = len(self.data) if length is None else length
        while stop:
            token, token_length, _ = self._entries[stop]
            tokens.append(token)
            stop -= token_length
        return tokens[::-1]

    def _endings(
        self, suffix: bytes, byte: int
    ) -> tuple[bytes, tuple[tuple[int, int, bytes], ...]]:
        """Return the suffix after consuming ``byte`` and a candidate entry per token it ends with, longest first."""
        suffix += bytes([byte])
        while suffix not in self._token_starts:
            suffix = suffix[1:]
        candidates = (suffix[start:] for start in range(len(suffix)))
        return suffix, tuple(
            (self._ranks[token], len(token), suffix)
            for token in candidates
            if token in self._ranks
        )


@cache
def _stand_ins() -> dict[int, str]:
    """Map to a placeholder each letter or digit that ``regex`` knows from a newer Unicode than tokenizer libraries."""
    alphanumerics = "".join(
        regex.findall(
            _ALPHANUMERIC_PATTERN, "".join(map(chr, range(sys.maxunicode + 1)))
        )
    )
    unsupported = Replace(Regex(_ALPHANUMERIC_PATTERN), "").normalize_str(alphanumerics)
    return dict.fromkeys(map(ord, unsupported), "\N{REPLACEMENT CHARACTER}")


class Encoder:
    """Encodes batches of texts. Uncached words arrive sorted, so each needs only a small prefix table update."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._matches = regex.compile(vocabulary.pattern)
        self._stand_ins = _stand_ins()

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = split_into_pieces(texts, word_ends=b".,")
        return join_pieces(self._memo(pieces), offsets)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or (masked := text.translate(self._stand_ins)) == text:
            return self._matches.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._matches.finditer(masked)
        ]

    @cached_property
    def _memo(self) -> PieceCache:
        table = PrefixTable(self._vocabulary)
        ranks = self._vocabulary.ranks

        def encode(piece: bytes) -> bytes:
            tokens = []
            for match in map(str.encode, self._split(piece.decode(errors="replace"))):
                if match in ranks:
                    tokens.append(ranks[match])
                else:
                    table.rewrite(match)
                    tokens += table.tokens()
            return struct.pack(f"<{len(tokens)}I", *tokens)

        return PieceCache(lambda pieces: list(map(encode, pieces)), pa.large_binary())


class Decoder:
    """Decodes batches of packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.large_binary(),
        )

    def __call__(self, packed: pa.Array) -> pa.Array:
        data, offsets = binary_to_buffers(packed)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"Packed token ids take {ID_TYPE.itemsize} bytes each")
        return join_pieces(
            self.tokens_of(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )

    def tokens_of(self, ids: np.ndarray) -> pa.Array:
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        return tokens


class _TokenEditor:
    def __init__(self, vocabulary: Vocabulary):
        self._encode = Encoder(vocabulary)
        self._decode = Decoder(vocabulary)

    def __call__(self, edits: pa.StructArray) -> pa.Array:
        prefix_ids, edited_spans, suffix_ids = zip(
            *(self._isolate(**edit) for edit in edits.to_pylist())
        )
        encoded = self._encode(pa.array(edited_spans, pa.large_binary())).to_pylist()
        return pa.array(
            map(b"".join, zip(prefix_ids, encoded, suffix_ids)), pa.binary()
        )

    def _isolate(
        self, packed: bytes, start: int | None, stop: int | None, new: bytes | None
    ) -> tuple[bytes, ...]:
        """Return the unchanged leading ids, the edited text span to re-encode, and the unchanged trailing ids."""
        data, token_offsets = binary_to_buffers(
            self._decode.tokens_of(np.frombuffer(packed, ID_TYPE))
        )
        text_bytes = data.tobytes()
        text = text_bytes.decode()
        start = len(text) if start is None else max(start, 0)
        start, stop = (
            len(text[:position].encode()) for position in (start, max(start, stop or 0))
        )
        # A boundary remains safe if the edit changes neither its space nor the preceding character.
        boundaries = find_safe_boundaries(data)
        left = boundaries[boundaries < start].max(initial=0)
        right = boundaries[boundaries > stop].min(initial=len(text_bytes))
        ids_start, ids_stop = (
            np.searchsorted(token_offsets, [left, right]) * ID_TYPE.itemsize
        )
        return (
            packed[:ids_start],
            text_bytes[left:start] + (new or b"") + text_bytes[stop:right],
            packed[ids_stop:],
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the packed encoding of each full text. Null and empty texts produce no ids.

    Special token strings are encoded as ordinary text. Rows are processed independently, without a shuffle.
    """
    return docs.withColumn(
        "token_ids",
        map_texts(docs.sparkSession, text_column, Encoder(vocabulary), "binary"),
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the decoded bytes (empty for null input). Unknown token ids raise an error."""
    return df.withColumn(
        "decoded", map_texts(df.sparkSession, ids_column, Decoder(vocabulary), "binary")
    )


def _round_trip(encode: Encoder, decode: Decoder, texts: pa.Array) -> pa.Array:
    ids = encode(texts)
    return pa.StructArray.from_arrays([ids, decode(ids)], ["token_ids", "decoded"])


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_ids``, using one Python worker per task instead of two."""
    round_trip = partial(_round_trip, Encoder(vocabulary), Decoder(vocabulary))
    result = map_texts(
        docs.sparkSession,
        text_column,
        round_trip,
        "struct<token_ids: binary, decoded: binary>",
    )
    output_columns = {
        name: col(f"token_ids.{name}") for name in ("token_ids", "decoded")
    }
    return docs.withColumn("token_ids", result).withColumns(output_columns)


def edit_encoded(
    df: DataFrame,
    vocabulary: Vocabulary,
    new_text: Column,
    start: Column | None = None,
    stop: Column | None = None,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Replace the zero-based character range [``start``, ``stop``) of each encoded text with ``new_text``.

    The result matches encoding the edited text in full, but only the words around the edit are re-encoded. Omit
    ``start`` to append, omit ``stop`` to insert, or pass a null ``new_text`` to delete the range.
    """
    positions = [
        lit(position).cast("long").alias(name)
        for name, position in (("start", start), ("stop", stop))
    ]
    edit = F.struct(
        utf8_bytes(ids_column).alias("packed"),
        *positions,
        new_text.cast("binary").alias("new"),
    )
    return df.withColumn(
        ids_column,
        map_column(df.sparkSession, edit, _TokenEditor(vocabulary), "binary"),
    )
