import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from portledger.sources.parquet import read_table, scan_feed
from portledger.sources.text_files import (
    malformed_table,
    read_text_feed,
    ingest_text_feed,
    write_text_feed,
)
from portledger.tables import CUSTOMER_FEED, DEVICE_FEED, Table
from tests.support import assert_rows_equal, frame, january, create_df

NOTES = Table("notes", {"seq": "bigint", "note": "string", "day": "date"})
# Building blocks for synthetic text: characters and tokens that CSV parsers may treat specially.
TEXT_FRAGMENTS = [*"\",\\\r\n \t#é物😀\ufeff\x00'a", '""', "\r\n", "NULL", "\\N"]


def test_delivery_columns_are_resolved_by_name(spark, tmp_path):
    frame(spark, "note, seq bigint", [("", 1), ("a\r", 2)]).write.parquet(
        str(tmp_path / "first")
    )
    later_df = frame(spark, "day date, extra, seq bigint", [(january(2), "x", 3)])
    later_df.write.parquet(str(tmp_path / "later" / "second"))
    assert_rows_equal(
        scan_feed(spark, str(tmp_path), NOTES),
        [(1, "", None), (2, "a\r", None), (3, None, january(2))],
    )


def test_read_table_supports_partition_columns(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, DEVICE_FEED)
    feed_df.write.partitionBy("delivery_date").parquet(
        str(tmp_path / f"{DEVICE_FEED.name}.parquet")
    )
    assert_rows_equal(read_table(spark, str(tmp_path), DEVICE_FEED), feed_df)


def make_edge_case_texts(rng):
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(2, 5))) for _ in range(900)
    ]
    return [None, "", "x" * 20_000, *TEXT_FRAGMENTS, *random_texts]


def test_csv_with_crlf_line_endings_preserves_values(spark, tmp_path):
    texts = make_edge_case_texts(random.Random(3))
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    ]
    lines = [
        "seq,note,day",
        *[f"{seq},{field}," for seq, field in enumerate(fields)],
        "",
    ]
    (tmp_path / "notes.csv").write_bytes("\r\n".join(lines).encode())
    result_df = read_text_feed(
        spark, str(tmp_path / "notes.csv"), NOTES, line_end="\r\n"
    )
    assert_rows_equal(
        result_df, [(seq, text, None, None) for seq, text in enumerate(texts)]
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(3)
    texts = make_edge_case_texts(rng)
    times = [None, datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1999, 12, 31)]
    rows = [
        {
            name: rng.choice([text, *rng.sample(texts, 2)])
            for name in CUSTOMER_FEED.text_columns
        }
        | {"product": text, "updated": rng.choice(times)}
        | {"installation_date": rng.choice([None, date(2020, 2, 29)])}
        for text in texts
    ]
    feed_df = create_df(spark, CUSTOMER_FEED, rows)
    write_text_feed(feed_df, str(tmp_path / "text"))
    assert_rows_equal(
        read_text_feed(spark, str(tmp_path / "text"), CUSTOMER_FEED),
        feed_df.select("*", lit(None)),
    )


def test_malformed_records_are_quarantined_with_raw_text(warehouse, tmp_path):
    # The last four records are corrupted on purpose.
    lines = [
        "seq,note,day",
        '1,"",2024-01-02',
        "2,,",
        "3,a,0000-00-00",
        "x,b,2024-01-02",
        "5,c",
        '6,"d\ne",2024-02-30',
    ]
    (tmp_path / "notes.csv").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        ingest_text_feed(warehouse, str(tmp_path / "notes.csv"), NOTES)
    assert_rows_equal(warehouse.read(NOTES), [(1, "", january(2)), (2, None, None)])
    parsed_rows = [
        (3, "a", None),
        (None, "b", january(2)),
        (5, "c", None),
        (6, "d\ne", None),
    ]
    assert_rows_equal(
        warehouse.read(malformed_table(NOTES)),
        [(*row, text) for row, text in zip(parsed_rows, lines[3:])],
    )


def test_reordered_csv_header_is_rejected(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("note,seq,day\na,1,2024-01-02\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_text_feed(spark, str(tmp_path / "notes.csv"), NOTES).collect()
