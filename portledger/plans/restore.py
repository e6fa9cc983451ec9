"""Point-in-time restore of the circuit master using only the raw archive, to recover from a bad load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from portledger.functions.dates import timestamp_ntz_literal
from portledger.operators.dedup import one_per_key
from portledger.operators.rules import filter_valid_rows
from portledger.plans.feeds import CIRCUITS
from portledger.sources.warehouse import Warehouse
from portledger.tables import CIRCUIT_ARCHIVE, CIRCUIT_MASTER, UPDATED_COLUMN, Table

RESTORED_CIRCUITS = Table("upe_main_restored", CIRCUIT_MASTER.types | UPDATED_COLUMN)


def build_circuit_master_as_of(archive_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest cleaned row for each circuit, among those updated before ``as_of``.

    The archive does not preserve arrival order, so ties are broken by sorting on all columns.
    """
    valid_df = filter_valid_rows(
        archive_df.filter(col("updated") < timestamp_ntz_literal(as_of)),
        CIRCUITS.rules(),
    )
    keyed_df = CIRCUITS.with_key(valid_df).selectExpr(*RESTORED_CIRCUITS.columns)
    return one_per_key(
        keyed_df, [CIRCUITS.key], [desc("updated"), *CIRCUIT_MASTER.columns]
    )


def restore_circuit_master(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Write the circuit master at ``as_of`` to a separate table and return it. The current master is not modified."""
    return warehouse.full_refresh(
        RESTORED_CIRCUITS,
        build_circuit_master_as_of(warehouse.read(CIRCUIT_ARCHIVE), as_of),
    )
