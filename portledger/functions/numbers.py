"""Numeric parsing of free text. Malformed input never raises, regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, lower, regexp_extract, when

_LEADING_NUMBER_PATTERN = (
    r"\A\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
)
_BANDWIDTH_PATTERN = r"\A([0-9]{1,6}(?:\.[0-9]{1,3})?) ?([kmg])(?:bps)?\z"


def lenient_number(column: Column | str) -> Column:
    """Parse the leading number of a string, so ``31a`` gives 31. Return 0 if there is none, and null for null."""
    leading_number = regexp_extract(column, _LEADING_NUMBER_PATTERN, 1).try_cast(
        "double"
    )
    return when(isnotnull(column), coalesce(leading_number, lit(0.0)))


def bandwidth_kbps(column: Column | str) -> Column:
    """Parse a string such as ``1.5M`` or ``100 Mbps`` to kbit/s, or null if invalid. Uses decimals so sums are exact."""
    lowercased = lower(column)
    amount = regexp_extract(lowercased, _BANDWIDTH_PATTERN, 1).try_cast("decimal(9,3)")
    unit = regexp_extract(lowercased, _BANDWIDTH_PATTERN, 2)
    return amount * when(unit == "m", 1_000).when(unit == "g", 1_000_000).otherwise(
        1
    ).cast("decimal(7,0)")


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since the product can overflow a 64-bit integer."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
