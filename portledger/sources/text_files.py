"""Feeds as UTF-8 CSV files with a header, read without altering any value that an audit depends on.

An empty field is null and ``""`` is the empty string. Quotes are escaped by doubling, whitespace is not trimmed, and
quoted values may contain newlines. Multiline CSV is not splittable, so a large feed should arrive as many files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from portledger.session import run_concurrently
from portledger.sources.scratch import save
from portledger.sources.warehouse import Warehouse
from portledger.tables import Table

MALFORMED_TEXT = "malformed_text"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def malformed_table(table: Table) -> Table:
    return Table(f"{table.name}_malformed", {**table.types, MALFORMED_TEXT: "string"})


def write_text_feed(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as CSV that round-trips losslessly through ``read_text_feed``."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_text_feed(
    spark: SparkSession, path: str, table: Table, line_end: str = "\n"
) -> DataFrame:
    """Read all CSV records. Malformed ones keep their parsable fields, with the raw record in ``malformed_text``.

    CSV columns resolve by position, so the read fails if the header differs from the declared columns.
    """
    # Spark reads any field equal to nullValue as null, even when quoted, so use a sentinel that no file contains.
    null_sentinel = uuid4().hex
    return (
        spark.read.schema(malformed_table(table).schema)
        .options(
            **_CSV_OPTIONS,
            lineSep=line_end,
            multiLine=True,
            enforceSchema=False,
            nullValue=null_sentinel,
        )
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=MALFORMED_TEXT,
            enableDateTimeParsingFallback=False,
        )
        .csv(path)
    )


def ingest_text_feed(
    warehouse: Warehouse, path: str, table: Table, line_end: str = "\n"
) -> None:
    """Parse the files once, overwrite ``table`` with the valid records, and append the rest to its quarantine table.

    Idempotent: a set of files already ingested with the same paths, sizes and modification times is skipped.
    """
    files_df = warehouse.spark.read.format("binaryFile").load(path)
    (fingerprint,) = files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    if (
        step_name := f"intake/{table.name}/{fingerprint}"
    ) in warehouse.finished_steps():
        return
    with warehouse.step(step_name) as step:
        parsed_df = save(read_text_feed(step.spark, path, table, line_end))
        run_concurrently(
            step.spark,
            lambda: step.replace(table, parsed_df.filter(isnull(MALFORMED_TEXT))),
            lambda: step.append(
                malformed_table(table), parsed_df.filter(isnotnull(MALFORMED_TEXT))
            ),
        )
