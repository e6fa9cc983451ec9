from __future__ import annotations

import random
import string
import struct
import sys
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE

from portledger.llm import queries
from portledger.llm.batches import byte_slices
from portledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    Decoder,
    Encoder,
    PrefixTable,
    Vocabulary,
    edit_encoded,
    encode_texts,
)
from portledger.llm.pieces import PieceCache, split_into_pieces, resolve_tokenizer_path
from portledger.llm.token_counts import TokenCounter
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows
from tests.support import assert_rows_equal, frame, get_physical_plan, sample_dir

FRAGMENTS = "ab the in ing 's 'll . , .. ! - 1 00 é 日 。 😀 A <|endoftext|>".split()
FRAGMENTS += [*" " * 6, *"\n\n\r\t\xa0\u2003\u3000\x85\x1c\u0301"]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


@cache
def vocabulary(name: str = queries.BPE_RANKS_FILE) -> Vocabulary:
    return Vocabulary.from_file(resolve_tokenizer_path(name))


@cache
def library(
    name: str = queries.BPE_RANKS_FILE, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=vocabulary(name).ranks, special_tokens={}
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def table() -> PrefixTable:
    return PrefixTable(vocabulary())


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("aeinst =.0", max_size=40), st.text("aeinst =.0", max_size=20))
def test_prefix_table_encodes_every_prefix_after_edits_and_appends(table, text, suffix):
    table.rewrite(text.encode())
    table.append(suffix.encode())
    for length in range(len(text + suffix) + 1):
        assert table.tokens(length) == library(pattern=r"[\s\S]+").encode_ordinary(
            (text + suffix)[:length]
        )


@pytest.mark.parametrize(
    "name", [queries.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(name):
    texts = [*make_edge_case_texts(3000), " a".join(map(chr, range(0x800)))]
    encoded = Encoder(vocabulary(name))(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [
        packed(library(name).encode_ordinary(text)) for text in texts
    ]
    assert Decoder(vocabulary(name))(encoded) == pa.array(texts, pa.binary())


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_digits():
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A contraction is a single token after a letter or digit; after any other symbol, the apostrophe groups with that symbol.
    texts = [f"{character}'s" for character in characters]
    encoded = Encoder(vocabulary())(pa.array(texts, pa.binary())).to_pylist()
    assert not [
        text
        for text, ids in zip(texts, encoded)
        if ids != packed(library().encode_ordinary(text))
    ]


def test_round_trip_query_matches_tiktoken_without_a_shuffle(spark, odd_corpus):
    for data_dir in (odd_corpus, sample_dir("sf0.001")):
        expected = []
        for doc_id, text, *_ in read_rows(data_dir, "documents"):
            ids = library().encode_ordinary(text or "")
            expected.append(
                (
                    doc_id,
                    len(ids),
                    *(
                        sha256(x).hexdigest()
                        for x in (packed(ids), (text or "").encode())
                    ),
                )
            )
        result_df = queries.byte_bpe_round_trip(spark, data_dir)
        assert_rows_equal(result_df, expected)
        assert "Exchange" not in get_physical_plan(result_df)


def test_incremental_edits_and_appends_match_full_reencoding(spark):
    rng = random.Random(2)
    texts = make_edge_case_texts(1200)
    positions = [None, *range(0, 40)]
    edits = [
        (old, rng.choice(positions), rng.choice(positions), new[:4] or None)
        for old, new in zip(texts, texts[1:])
    ]
    encoded_df = encode_texts(
        frame(spark, "text, a int, b int, new", [*edits, (None, None, None, "x")]),
        vocabulary(),
    )
    for text, start, stop, new, ids in edit_encoded(
        encoded_df, vocabulary(), *map(col, ["new", "a", "b"])
    ).collect():
        text = text or ""
        start = len(text) if start is None else start
        assert ids == packed(
            library().encode_ordinary(
                text[:start] + (new or "") + text[max(start, stop or 0) :]
            )
        )


@pytest.mark.parametrize("ids", [packed([50256]), packed([2**31]), b"abc"])
def test_decoder_rejects_invalid_token_ids(ids):
    with pytest.raises(ValueError):
        Decoder(vocabulary())(pa.array([ids]))


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_piece_token_counts_sum_to_full_text_counts(name):
    texts = [*make_edge_case_texts(3000), *EDGE_CASE_TEXTS[1:]]
    counter = TokenCounter(resolve_tokenizer_path(name), batch_bytes=4096)
    assert counter(pa.array(texts, pa.binary())).to_pylist() == reference_token_counts(
        name, texts
    )
    assert counter(pa.array([b"", b""])).to_pylist() == [0, 0]


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_text_without_spaces_is_split_at_line_breaks(name):
    text = "\n".join(f"第{line}行。" for line in range(500))
    counter = TokenCounter(resolve_tokenizer_path(name))
    texts = pa.array([text], pa.binary())
    assert " " in counter.safe_gaps
    assert len(split_into_pieces(texts, gaps=counter.safe_gaps.encode())[0]) == 500
    assert counter(texts).to_pylist() == reference_token_counts(name, [text])


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_text_without_whitespace_is_tokenized_in_small_chunks(name, monkeypatch):
    rng = random.Random(3)
    fragments = [*filter(str.strip, FRAGMENTS), *string.punctuation, *"½，", "<s>"]
    texts = [
        "".join(rng.choices(fragments, k=20_000)),
        "第一行。" * 5000,
        '{"key":[12,3.5e-7]},' * 2000,
    ]
    counter = TokenCounter(resolve_tokenizer_path(name), batch_bytes=16)
    chunk_sizes = []
    original_encode = counter._encode_batch
    monkeypatch.setattr(
        counter,
        "_encode_batch",
        lambda chunks: chunk_sizes.extend(map(len, chunks)) or original_encode(chunks),
    )
    texts += [f"word {text}" for text in texts]
    assert counter(pa.array(texts, pa.binary())).to_pylist() == reference_token_counts(
        name, texts
    )
    assert max(chunk_sizes) < 500


def test_texts_are_not_split_inside_multi_word_tokens(tmp_path):
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", " ", "\n", "a ", "a b"])
    }
    Tokenizer(BPE(token_to_id, [("a", " "), ("a ", "b")])).save(
        str(tmp_path / "phrases.json")
    )
    assert TokenCounter(tmp_path / "phrases.json")(
        pa.array([b"a b\na b", b"b a"])
    ).to_pylist() == [3, 3]


def test_token_counts_query_matches_reference_tokenizer(spark, odd_corpus):
    for data_dir in (odd_corpus, sample_dir("sf0.001")):
        doc_ids, texts = zip(
            *(
                (doc_id, text or "")
                for doc_id, text, *_ in read_rows(data_dir, "documents")
            )
        )
        counts = reference_token_counts(queries.TOKENIZER_FILE, list(texts))
        expected = [
            (doc_id, len(text.encode()), n, n > 1024)
            for doc_id, text, n in zip(doc_ids, texts, counts)
        ]
        assert_rows_equal(queries.token_counts(spark, data_dir), expected)


def test_slices_are_balanced_by_bytes():
    texts = pa.array(
        [b"a" * size for size in (300, 300, 300, 5000, 0, 0, 0, 0, 0, 0, 0, 0, 0)]
    )
    assert [len(batch) for batch in byte_slices(texts, 1000)] == [2, 1, 1, 7, 2]


def test_piece_cache_computes_each_piece_once_until_full():
    cache_misses = []
    piece_cache = PieceCache(
        lambda pieces: cache_misses.append(pieces) or list(map(len, pieces)),
        pa.int64(),
        limit=400,
    )
    for pieces in ([b"bb", b"a", b"bb"], [b"a", b"ccc"], [b"a"]):
        assert piece_cache(pa.array(pieces)).to_pylist() == list(map(len, pieces))
    assert cache_misses == [[b"a", b"bb"], [b"ccc"], [b"a"]]
