"""Near-duplicate detection with SimHash and exact range search over vantage-point trees.

Fingerprints are deduplicated first. The upper levels of a tree are fitted to a bounded sample, and their leaves define
the shards. Every fingerprint is indexed in its home shard, and is also sent as a probe to other shards whose boundary
is within the search radius. A task builds the lower levels over a shard's indexed points and queries them with both
those points and the probes. The sample affects only shard balance, never which pairs are found.

Hamming distances concentrate around their median, so the triangle inequality prunes well only for a small radius. Two
trees are therefore used, each over one half of the bits: two fingerprints within 3 bits are within 1 bit in at least
one half. About a quarter of the queries then cross a boundary, compared with more than half when using all bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from portledger.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    map_texts,
    prepare_workers,
)
from portledger.llm.components import union_sets, with_component_minimum
from portledger.llm.documents import filter_kept_documents, sha256
from portledger.llm.vantage_tree import ALL_BITS, HammingMetric, VantagePointTree
from portledger.session import shuffle_partitions
from portledger.sources.scratch import save

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARD_SIZE = 2**15
# Maximum sample size for fitting the upper tree levels, which are sent to every task. Past this limit, shards grow.
SAMPLE_LIMIT = 2**19
_SAMPLE_PER_SHARD = 64
_LEAF_SIZE = 192
_CHUNK_SIZE = 2**19
_QUERY_BATCH_SIZE = 2**11
_HALF_MASKS = (2**32 - 1, ALL_BITS ^ (2**32 - 1))
_WHITESPACE_PATTERN = re.compile(rb"\s")

PairBatches = Iterator[np.ndarray]


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, processing about one megabyte of text at a time."""
    start, words, has_shingle = 0, [], False
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES)
        stop = whitespace.start() if whitespace else len(text)
        words += text[start:stop].lower().split()
        if (count := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count
            )
            words, has_shingle = words[count:], True
        start = stop
    if words and not has_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, texts.to_pylist()):
        for hashes in _shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0, bitorder="little").view("<i8"))


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the 64-bit ``fingerprint``: the bits that are set in over half of the XXH64 hashes of a text's shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint = map_texts(
        docs.sparkSession,
        text_column,
        partial(_compute_fingerprints, shingle_words),
        "long",
    )
    return docs.withColumn("fingerprint", fingerprint)


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], chunk_size: int = _CHUNK_SIZE
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into chunks of about ``chunk_size`` rows."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        if (count := count + len(array)) >= chunk_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _spanning_forest(pairs: PairBatches) -> PairBatches:
    """Reduce the pairs to a forest with the same connected components and fewer edges than fingerprints."""
    forest = np.empty((0, 2), np.uint64)
    for chunk in pairs:
        points, endpoints = np.unique(
            np.concatenate([forest, chunk]).ravel(), return_inverse=True
        )
        roots = np.arange(len(points))
        union_sets(roots, endpoints[0::2], endpoints[1::2])
        forest = np.column_stack([points, points[roots]])[points != points[roots]]
    yield forest


@dataclass(frozen=True)
class _ShardSearch:
    """Executor-side routing and search. Even shard ids belong to the first tree and odd ids to the second."""

    max_distance: int
    only_forest: bool

    def metrics(self, tree_id: int) -> list[HammingMetric]:
        return [
            HammingMetric(_HALF_MASKS[tree_id], self.max_distance // 2),
            HammingMetric(ALL_BITS, self.max_distance),
        ]

    def route(
        self, trees: list[VantagePointTree], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for points in _coalesce_arrays(
            batch[0].to_numpy().view(np.uint64) for batch in batches
        ):
            for tree_id, tree in enumerate(trees):
                for leaf, queries, is_home in tree.visits(points, at_home=True):
                    indexed = queries[is_home]
                    probes = queries[~is_home]
                    shard = 2 * leaf + tree_id
                    point_lists = to_list_array(
                        np.append(indexed, probes).view(np.int64),
                        [len(indexed), len(probes)],
                    )
                    yield pa.record_batch(
                        {
                            "shard": [shard, shard],
                            "visiting": [False, True],
                            "points": point_lists,
                        }
                    )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (shard, is_probe, points.values.to_numpy().view(np.uint64))
            for batch in batches
            for shard, is_probe, points in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            )
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            pairs = _coalesce_arrays(
                filter(len, self._search_shard(shard % 2, shard_rows))
            )
            for chunk in _spanning_forest(pairs) if self.only_forest else pairs:
                endpoints = np.sort(chunk.view(np.int64), axis=1)
                yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _search_shard(
        self, tree_id: int, rows: Iterator[tuple[int, bool, np.ndarray]]
    ) -> PairBatches:
        """Index the shard's own points in memory, then stream the probes in chunks. Probe rows must come last."""
        for is_probe, group in groupby(rows, itemgetter(1)):
            arrays = map(itemgetter(2), group)
            if not is_probe:
                arrays = [np.concatenate(list(arrays))]
                tree = VantagePointTree(arrays[0], self.metrics(tree_id), _LEAF_SIZE)
            for chunk in _coalesce_arrays(arrays):
                for leaf, queries, is_home in tree.visits(chunk, at_home=not is_probe):
                    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                        block = slice(start, start + _QUERY_BATCH_SIZE)
                        yield self._close_pairs(
                            tree_id, queries[block], is_home[block], tree.leaves[leaf]
                        )

    def _close_pairs(
        self, tree_id: int, queries: np.ndarray, is_home: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return the (query, point) pairs within ``max_distance``.

        To avoid duplicates, a pair is emitted only by the first tree guaranteed to find it, and within a leaf only
        for its lower fingerprint.
        """
        matches = np.flatnonzero(
            np.bitwise_count(queries[:, None] ^ points) <= self.max_distance
        )
        rows, columns = np.divmod(matches, max(len(points), 1))
        left = queries[rows]
        right = points[columns]
        first_metric = self.metrics(0)[0]
        owned_by_tree = (first_metric.distance(left, right) <= first_metric.reach) == (
            tree_id == 0
        )
        return np.column_stack([left, right])[
            owned_by_tree & (~is_home[rows] | (left < right))
        ]


def find_close_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    only_forest: bool = False,
) -> DataFrame:
    """Return each pair ``a`` < ``b`` within ``max_distance`` bits once, given a single column of distinct fingerprints.

    Dense clusters produce very many pairs. With ``only_forest``, each shard returns only a forest with the same
    connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    search = _ShardSearch(max_distance, only_forest)
    points = fingerprints.toDF("point").dropna()
    sample_mod = max(
        shard_size // _SAMPLE_PER_SHARD, points.count() // SAMPLE_LIMIT + 1
    )
    sample = np.sort(
        points.filter(pmod(xxhash64("point"), lit(sample_mod)) == 0)
        .toArrow()["point"]
        .to_numpy()
    )
    trees = [
        VantagePointTree(
            sample.view(np.uint64), search.metrics(tree_id), _SAMPLE_PER_SHARD
        )
        for tree_id in range(2)
    ]

    prepare_workers(spark)
    routed = points.mapInArrow(
        partial(search.route, trees), "shard long, visiting boolean, points array<long>"
    )
    shards = routed.repartition(
        shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard", "visiting")
    return shards.mapInArrow(search.search, "a long, b long")


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts without words share
    a component. ``component_id`` is the smallest id in the connected component, and that document is kept. Null ids
    sort last, and the text digest breaks ties between duplicate ids.
    """
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    texts = with_fingerprints(
        texts.withColumn("text_sha256", sha256("text")), "text", shingle_words
    )
    fingerprints = save(texts.drop("text"))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_sha256")
    nodes = save(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first")
        )
    )
    edges = find_close_fingerprint_pairs(
        nodes.select("node"), max_distance, shard_size, only_forest=True
    )
    # Spark's skew join handling splits a frequent fingerprint only if both sides come directly from a shuffle.
    components = save(with_component_minimum(nodes, edges, "first")).withColumnRenamed(
        "node", "fingerprint"
    )
    dedup_columns = [
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
    ]
    return fingerprints.join(components, "fingerprint").select(
        *fingerprints.columns, *dedup_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per near-duplicate group, with all its columns, as chosen by ``find_near_duplicates``."""
    dedup_results = find_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return filter_kept_documents(docs, dedup_results, id_column, text_column)
