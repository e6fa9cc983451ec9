from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from portledger.llm import queries
from portledger.llm.exact_dedup import (
    INITIAL_DEPTH,
    BucketDirectory,
    TextIndex,
    _combine_and_assign_buckets,
    drop_exact_duplicates,
)
from portledger.llm.queries_sql import EXACT_DEDUP_SQL
from tests.support import assert_rows_equal, frame, sample_dir


def test_exact_dedup_matches_reference_sql(spark, odd_corpus):
    for data_dir in (odd_corpus, sample_dir("sf0.01")):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            expected, actual = connection.sql(EXACT_DEDUP_SQL), queries.exact_copies(
                spark, data_dir
            )
            assert actual.columns == expected.columns
            assert_rows_equal(actual, expected.fetchall())


def test_splits_only_overflowing_buckets_and_doubles_directory():
    directory = BucketDirectory(["0", "1"]).split(
        np.array([6, 6, 1, 1, 2, 2, 2, 2]), capacity=10
    )
    assert directory.prefixes == ["000", "001", "01", "1"]
    assert directory.slots().tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


@pytest.mark.parametrize("key_bits", [64, 6])
def test_incremental_index_distinguishes_texts_despite_hash_collisions(
    spark, tmp_path, key_bits
):
    def open_index() -> TextIndex:
        return TextIndex(
            spark,
            tmp_path,
            300,
            key=lambda text: shiftleft(xxhash64(text), 64 - key_bits),
        )

    def add_and_verify(
        batch_name: str, batch: list[tuple], all_rows: list[tuple]
    ) -> None:
        group_sizes = Counter(text for _, text in all_rows)
        keep_ids = {text: doc_id for doc_id, text in sorted(all_rows)}
        result_df = (
            open_index()
            .add(frame(spark, "doc_id bigint, text", batch).repartition(3), batch_name)
            .drop("text_sha256")
        )
        assert_rows_equal(
            result_df,
            [
                (doc_id, keep_ids[text], group_sizes[text], doc_id == keep_ids[text])
                for doc_id, text in batch
            ],
        )

    first_batch = [(doc_id, "abc"[doc_id % 3] * (doc_id % 31)) for doc_id in range(200)]
    second_batch = [(-1, "aaa"), (500, "new")]
    add_and_verify("first", first_batch, first_batch)
    buckets_before = open_index().buckets()
    assert max(map(len, buckets_before)) > INITIAL_DEPTH
    add_and_verify("second", second_batch, first_batch + second_batch)
    assert (
        1
        <= sum(
            open_index().buckets().get(prefix) != folders
            for prefix, folders in buckets_before.items()
        )
        <= 2
    )
    add_and_verify("second", second_batch, first_batch + second_batch)


@pytest.mark.parametrize("length, per_batch", [(100, 5), (6 * 2**20, 1)])
def test_map_side_combine_emits_frequent_text_once_regardless_of_length(
    length, per_batch
):
    def make_entry(key: int, text: bytes, doc_id: int) -> dict:
        return {
            "key": key,
            "text": text,
            "size": len(text),
            "keep_id": doc_id,
            "group_size": 1,
            "chain_length": 1,
        }

    batches = (
        [make_entry(0, b"x" * length, n)] * per_batch
        + [make_entry(n, bytes([n]) * 2**19, -n)]
        for n in range(1, 21)
    )
    output_batches = _combine_and_assign_buckets(
        BucketDirectory().slots(), map(pa.RecordBatch.from_pylist, batches)
    )
    output_rows = zip(
        *pa.Table.from_batches(output_batches)
        .select(["key", "keep_id", "group_size"])
        .to_pydict()
        .values()
    )
    assert_rows_equal(
        output_rows, [(0, 20, 20 * per_batch), *[(n, -n, 1) for n in range(1, 21)]]
    )


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_text(odd_docs, odd_rows):
    deduplicated_rows = drop_exact_duplicates(odd_docs).collect()
    sorted_rows = sorted(odd_rows, key=lambda row: -1 if row[0] is None else row[0])
    assert_rows_equal(
        [(row.text or "", row.doc_id) for row in deduplicated_rows],
        {row[1] or "": row[0] for row in sorted_rows}.items(),
    )
    assert set(deduplicated_rows) <= set(odd_docs.collect())
