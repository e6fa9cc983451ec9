"""Hourly counts of invalid port positions in the core stream, by event time (the update time at the source).

Event times can be months late or in the future, so a watermark would drop rows that should be counted. Hourly windows
are therefore never finalized: each batch's counts are added to the stored totals. Rows are excluded only if they have
no event time or are already past the archive's retention period on delivery.

Duplicates count once: they are removed here within a batch, and by the ingestion ledger across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, make_dt_interval, when

from portledger.functions.dates import start_of_day, retention_cutoff
from portledger.functions.text import is_integer_text
from portledger.operators.cleaning import union_by_name
from portledger.plans.feeds import CORES
from portledger.sources.warehouse import Step
from portledger.streaming.deliveries import DeliveryBatch, StreamJob
from portledger.tables import ARRIVAL_COLUMNS, Table

_CHECKED_COLUMNS = {
    "bad_shelf": "ne_shelf",
    "bad_slot": "ne_slot",
    "bad_port": "ne_port",
}
_COUNT_COLUMNS = ("feed_rows", *_CHECKED_COLUMNS)
CORE_QUALITY = Table(
    "core_quality_hourly",
    {"hour_start": "timestamp_ntz"} | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
)


def _compute_quality_flags(cores_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows within retention, each with its event hour and a 0/1 flag per metric."""
    retained_df = cores_df.filter(
        col("updated") >= retention_cutoff("delivery_date", CORES.retention_days)
    )
    hour_start = start_of_day(col("updated").cast("date")) + make_dt_interval(
        hours=hour("updated")
    )
    invalid_flags = [
        when(~is_integer_text(column), 1).otherwise(0).alias(name)
        for name, column in _CHECKED_COLUMNS.items()
    ]
    return retained_df.select(
        *ARRIVAL_COLUMNS,
        hour_start.alias("hour_start"),
        lit(1).alias("feed_rows"),
        *invalid_flags,
    ).distinct()


def _update_hourly_counts(step: Step, deliveries: DeliveryBatch) -> None:
    grouped_by_hour = union_by_name(
        [step.read(CORE_QUALITY), _compute_quality_flags(deliveries.rows[CORES])]
    ).groupBy("hour_start")
    step.replace(
        CORE_QUALITY,
        grouped_by_hour.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]),
    )


CORE_QUALITY_JOB = StreamJob(
    "core_quality",
    {CORES: ["updated", *_CHECKED_COLUMNS.values()]},
    _update_hourly_counts,
)
