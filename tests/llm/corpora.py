"""Small synthetic test corpora that cover edge cases."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally. Every synthetic table includes them to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "size group draw row range start offset shard slot key mix score language statistics fingerprint document place "
    "token_ids decoded n_tokens kept keep_id text_sha256 component_id held_out node point first words"
).split()
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Two synthetic languages and a synthetic toxic word.
SYLLABLES = {
    "xa": "ka to mi ra su ne ko ha yu ri".split(),
    "xb": "schl erg ölt ung brü zwe pf ich eck orf".split(),
}
TOXIC_WORD = "qwixzyp"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "12 345 !?",
    "one",
    "Two WORDS",
    "two words",
    "  it's   we'll\n\n they'd \xa0 a\u2003 b\u3000 c \x1f d\x85 e  ",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>c",
    "日本語のテキスト 😀😀 ÉCOLE e\u0301 İ \x00 end.",
    "\u0301\u0301",
    "x" * 70_001,
]


def generate_text(lang: str, num_words: int, seed: Hashable) -> str:
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_documents() -> list[tuple]:
    """Build documents with exact and near duplicates, edge-case texts, a text over 1 MB, and null and duplicate IDs."""
    texts = [
        (generate_text(lang, 40 + 9 * seed, seed), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    texts += [texts[0]] * 30 + [
        (texts[-1][0] + suffix, "xb") for suffix in (" ung", " erg", " ich pf")
    ]
    texts += [(text, None if i % 2 else "xa") for i, text in enumerate(EDGE_CASE_TEXTS)]
    texts.append((generate_text("xa", 200_000, "long"), "xa"))
    sources = ["web", "web", "web", "books", "Wiki", "éco", None]
    rows = [
        (doc_id, *text, sources[doc_id % 7], None) for doc_id, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, generate_text("xb", 30, seed), "xb", "tiny" if seed else None, 1)
        for seed in range(2)
    ]
    return [
        *rows,
        rows[5],
        (5, rows[5][1], "xb", "books", 0),
        (7, generate_text("xa", 50, "again"), "xa", "web", 0),
        *null_id_rows,
    ]


def make_edge_case_labels() -> list[tuple]:
    rows = [(doc_id, doc_id % 2, int(doc_id % 5 == 0)) for doc_id in range(0, 120, 3)]
    return [*rows, rows[1], (3, 0, 1), (None, 1, 1), (4, None, None), (8, 7, -1)]


def write_corpus(
    folder: Path,
    documents: Iterable[tuple] = (),
    labels: Iterable[tuple] = (),
    embeddings: Iterable[tuple] = (),
) -> str:
    tables = [
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
        ("embeddings", EMBEDDINGS_SCHEMA, embeddings),
    ]
    for name, schema, rows in tables:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
