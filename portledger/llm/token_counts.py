"""Token counting with the tokenizer's native library, without passing token ids to Spark.

Texts are passed to the library through an Arrow UDF. They are split at whitespace that no token spans, including line
breaks, since some scripts have no spaces. Pieces that are still long are split where punctuation follows a word.
Uncached pieces are encoded in batches of similar byte size, and only their token counts are returned.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from portledger.llm.batches import byte_slices, map_texts
from portledger.llm.pieces import MAX_CACHE_BYTES, PieceCache, split_into_pieces

BATCH_BYTES = 2**18
_WHITESPACE = " \t\n\r"
_WHITESPACE_IN_TOKEN = re.compile(r"\S(\s)")
# ASCII and CJK punctuation. The underscore is excluded because some tokenizers treat it as a word character.
_PUNCTUATION = string.punctuation.replace("_", "") + "、。，！？"
_AFTER_WORD_PATTERN = r"(?<=[^\W_])"
_DUMMY_WORD = "a"


class TokenCounter:
    """Counts tokens using a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model)."""

    def __init__(self, path: str | Path, batch_bytes: int = BATCH_BYTES):
        self._format = Path(path).suffix
        self._batch_bytes = batch_bytes
        if self._format not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model file, not {path}")
        self._definition = Path(path).read_bytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = split_into_pieces(texts, gaps=self.safe_gaps.encode())
        first_piece_cache, continuation_cache = self._memos
        counts = continuation_cache(pieces).to_numpy().copy()
        first_indices = offsets[:-1][np.diff(offsets) > 0]
        counts[first_indices] = first_piece_cache(pieces.take(first_indices)).to_numpy()
        return pa.array(np.diff(np.append(0, np.cumsum(counts))[offsets]))

    @cached_property
    def safe_gaps(self) -> str:
        """Whitespace characters that are safe to split before, because no token merges them with a preceding word."""
        unsafe_chars = {
            char
            for token in self._tokens()
            for char in _WHITESPACE_IN_TOKEN.findall(token)
        }
        return "".join(char for char in _WHITESPACE if char not in unsafe_chars)

    @cached_property
    def safe_signs(self) -> str:
        """Punctuation that long pieces can be split before, because it is never merged with a preceding word."""
        unsafe_chars = {
            char
            for token in self._tokens()
            for char in re.findall(_AFTER_WORD_PATTERN + r"\W", token)
        }
        return "".join(
            char
            for char in _PUNCTUATION
            if char not in unsafe_chars and self._ends_a_word(char)
        )

    def _tokens(self) -> list[str]:
        if self._format == ".model":
            return [
                self._library.id_to_piece(token_id).replace("▁", " ")
                for token_id in range(len(self._library))
            ]
        ids = [[token_id] for token_id in self._library.get_vocab().values()]
        return self._library.decode_batch(ids, skip_special_tokens=False)

    def _ends_a_word(self, char: str) -> bool:
        """Check that the pre-tokenizer splits before ``char``, as tokens in .json files may hold partial characters."""
        if self._format == ".model":
            return True
        pre_tokenizer = self._library.pre_tokenizer
        return (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str(_DUMMY_WORD + char)) == 2
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor | Tokenizer:
        if self._format == ".model":
            return SentencePieceProcessor(model_proto=self._definition, num_threads=1)
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_batch(self, texts: list[str]) -> list:
        if self._format == ".model":
            return self._library.encode(texts)
        return self._library.encode_batch_fast(texts, add_special_tokens=False)

    @cached_property
    def _memos(self) -> tuple[PieceCache, PieceCache]:
        """Token count caches for the first piece of a text and for continuation pieces.

        Some tokenizers mark the start of a text. For those, continuation pieces are encoded after a dummy word.
        """
        samples = [f"{char}b".encode() for char in self.safe_gaps]
        prefix = (
            ""
            if self._lengths("", samples) == self._lengths(_DUMMY_WORD, samples)
            else _DUMMY_WORD
        )
        return (
            PieceCache(partial(self._lengths, ""), pa.int64(), MAX_CACHE_BYTES // 8),
            PieceCache(partial(self._lengths, prefix), pa.int64()),
        )

    def _length(self, text: str) -> int:
        return len(self._encode_batch([text])[0])

    def _lengths(self, prefix: str, pieces: list[bytes]) -> list[int]:
        lengths, prefix_length = [], self._length(prefix)
        for batch in byte_slices(
            pa.array(pieces, pa.large_binary()), self._batch_bytes
        ):
            strings = [
                prefix + piece.decode(errors="replace")
                for piece in batch.to_numpy(zero_copy_only=False)
            ]
            if len(strings) == 1:
                lengths.append(self._length_in_parts(strings[0]) - prefix_length)
            else:
                lengths += [
                    len(encoding) - prefix_length
                    for encoding in self._encode_batch(strings)
                ]
        return lengths

    def _length_in_parts(self, piece: str) -> int:
        """Count the tokens of an oversized piece in parts, as the libraries use many times the input size in memory."""
        parts = self._parts(piece)
        return self._length(next(parts)) + sum(
            self._length(_DUMMY_WORD + part) - self._length(_DUMMY_WORD)
            for part in parts
        )

    def _parts(self, piece: str) -> Iterator[str]:
        start, min_chars = 0, self._batch_bytes // 4 + 1
        if len(piece) > min_chars and self.safe_signs:
            split_pattern = re.compile(
                f"{_AFTER_WORD_PATTERN}[{re.escape(self.safe_signs)}]"
            )
            while match := split_pattern.search(piece, start + min_chars):
                yield piece[start : match.start()]
                start = match.start()
        yield piece[start:]


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the token count of each full text, without added special tokens, truncation or padding.

    Special token strings inside a text are counted as the library counts them. Null and empty texts have 0 tokens.
    Rows are processed independently, with no shuffle.
    """
    return docs.withColumn(
        "n_tokens",
        map_texts(docs.sparkSession, text_column, TokenCounter(tokenizer_path), "long"),
    )
