"""Assign fault codes to rows from an ordered list of rules. Later rules take precedence over earlier ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from portledger.operators.cleaning import fill_defaults


@dataclass(frozen=True)
class Fault:
    """A classification rule: a fault code, its description, and the condition that triggers it."""

    code: str
    remark: str
    applies: Column


def fault_code(faults: Sequence[Fault]) -> Column:
    """Return the code of the last matching fault, or null if none matches."""
    return coalesce(*[when(fault.applies, fault.code) for fault in reversed(faults)])


def matched_codes(faults: Sequence[Fault]) -> Column:
    """Return the comma-separated codes of all matching faults, in rule order."""
    return concat_ws(",", *[when(fault.applies, fault.code) for fault in faults])


def classify_faults(
    df: DataFrame, faults: Sequence[Fault], code_prefix: str = ""
) -> DataFrame:
    """Add ``faulty`` ('1' or '0') and the last matching fault's ``remark_code`` and ``remark`` ('' if none matches)."""
    code = col("_fault")
    classified = df.withColumn("_fault", fault_code(faults)).withColumns(
        {
            "faulty": when(code.isNotNull(), "1"),
            "remark_code": concat(lit(code_prefix), code),
            "remark": coalesce(
                *[when(code == fault.code, fault.remark) for fault in faults]
            ),
        }
    )
    return fill_defaults(
        classified.drop("_fault"), {"faulty": "0", "remark_code": "", "remark": ""}
    )
