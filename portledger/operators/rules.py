"""Ordered data quality rules, applied in a single pass.

Order matters: each rule sees the output of earlier repairs, and a rejected row is excluded from later audits. The
valid rows, audit counts and quarantine reasons are all derived from the same rule list.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from portledger.operators.cleaning import delete_where


class Repair:
    """A rule that transforms ``columns`` without dropping rows, by calling ``operator(df, columns, *arguments)``."""

    def __init__(
        self,
        operator: Callable[..., DataFrame],
        columns: Sequence[str],
        *arguments: object,
    ):
        self.operator = operator
        self.columns = columns
        self.arguments = arguments

    def apply(self, df: DataFrame) -> DataFrame:
        return self.operator(df, self.columns, *self.arguments)


@dataclass(frozen=True)
class Check:
    """A validation rule. Rows matching ``broken`` are counted under ``remark``, rejected with ``reason``, or both."""

    broken: Column
    remark: str | None = None
    reason: str | None = None


Rule = Repair | Check


def _audit_flag_columns(rules: Sequence[Rule]) -> dict[str, str]:
    remarks = [rule.remark for rule in rules if isinstance(rule, Check) and rule.remark]
    return {remark: f"_audit_{index}" for index, remark in enumerate(remarks)}


def _run_checks(
    df: DataFrame, checks: Sequence[Check], flag_columns: Mapping[str, str]
) -> DataFrame:
    reason, flag_exprs = col("reason"), {}
    for check in checks:
        if check.remark:
            flag_exprs[flag_columns[check.remark]] = check.broken & reason.isNull()
        if check.reason:
            reason = coalesce(reason, when(check.broken, check.reason))
    return df.withColumns(flag_exprs | {"reason": reason})


def _apply_and_flag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    df = df.withColumn("reason", lit(None).cast("string"))
    for rule_type, rule_group in groupby(rules, type):
        df = (
            apply_repairs(df, list(rule_group))
            if rule_type is Repair
            else _run_checks(df, list(rule_group), _audit_flag_columns(rules))
        )
    return df


def apply_repairs(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the repairs in ``rules``, skipping the checks."""
    for rule in rules:
        if isinstance(rule, Repair):
            df = rule.apply(df)
    return df


def repaired_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the names of the columns that the rules may modify."""
    return sorted(
        {name for rule in rules if isinstance(rule, Repair) for name in rule.columns}
    )


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return all rows, repaired, with the ``reason`` from the first check that rejects each, or null if none does."""
    return _apply_and_flag(df, rules).drop(*_audit_flag_columns(rules).values())


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the repaired rows that are not rejected by any check."""
    for rule_type, rule_group in groupby(
        (rule for rule in rules if isinstance(rule, Repair) or rule.reason), type
    ):
        if rule_type is Repair:
            df = apply_repairs(df, list(rule_group))
        else:
            df = delete_where(df, reduce(or_, (check.broken for check in rule_group)))
    return df


def count_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per audit and group with ``remarks``, ``occurrences`` (even if 0) and the group's ``feed_rows``.

    All audits share a single scan, and only one partial aggregate per task and group is shuffled.
    """
    flag_columns = _audit_flag_columns(rules)
    count_exprs = [count_if(flag).alias(flag) for flag in flag_columns.values()]
    audit_structs = [
        struct(lit(remark).alias("remarks"), col(flag).alias("occurrences"))
        for remark, flag in flag_columns.items()
    ]
    totals_df = (
        _apply_and_flag(df, rules)
        .groupBy(*by)
        .agg(count("*").alias("feed_rows"), *count_exprs)
    )
    return totals_df.select(*by, inline(array(*audit_structs)), "feed_rows")


def reject_and_count(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the audit counts. A rejection is attributed only to the first rejecting check."""
    return filter_valid_rows(df, rules), count_violations(df, rules, by)


def build_audit_log_entries(
    counts_df: DataFrame, table_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert audit counts to log entries for ``table_name``, omitting audits with no violations."""
    violations_df = counts_df.filter(col("occurrences") > 0)
    return violations_df.select(
        *by, lit(table_name).alias("table_name"), "remarks", "occurrences"
    )
