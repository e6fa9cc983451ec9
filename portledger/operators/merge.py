"""Upsert a batch into a master table that has a unique, case-insensitive key.

The batch is deduplicated by keeping the entire first row per key, ordered by ``prefer``. Deduplication and the join
to the master use the same partitioning, so each table is shuffled once. A bucketed master already includes its
match columns. The result is then aligned with its buckets, and a master read from those buckets is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from portledger.operators.cleaning import union_by_name
from portledger.operators.dedup import SortOrder, rank_within_key
from portledger.operators.joins import disable_broadcast
from portledger.operators.keys import match_column_names, with_match_columns
from portledger.operators.packing import PackedColumns


def _data_columns(master: DataFrame, key: str) -> list[str]:
    return [name for name in master.columns if name not in match_column_names([key])]


def _join_old_and_new(
    master: DataFrame,
    batch: DataFrame,
    key: str,
    prefer: SortOrder,
    spell_like: SortOrder = (),
    buckets: int | None = None,
) -> DataFrame:
    """Full outer join the master (``old_*`` columns) to the deduplicated batch (``new_*``), excluding null keys."""
    on = match_column_names([key])
    has_key = f"{key} IS NOT NULL"
    columns = _data_columns(master, key)
    # Spark skips this shuffle if the data is already partitioned by bucket.
    old = (
        master.filter(has_key).repartition(buckets, *on)
        if buckets
        else with_match_columns(master, [key])
    )
    old = old.filter(has_key).selectExpr(
        *on, *[f"{name} AS old_{name}" for name in columns]
    )
    new = rank_within_key(batch.filter(has_key), [key], prefer, 1).selectExpr(
        *on, *[f"{name} AS new_{name}" for name in columns]
    )
    if spell_like:
        canonical_keys = rank_within_key(batch, [key], spell_like, 1).selectExpr(
            *on, f"{key} AS new_{key}"
        )
        new = new.drop(f"new_{key}").join(disable_broadcast(canonical_keys), on)
    return old.join(new.repartition(buckets, *on) if buckets else new, on, "full")


def _join_old_and_new_packed(
    master: DataFrame,
    batch: DataFrame,
    key: str,
    prefer: SortOrder,
    spell_like: SortOrder,
    buckets: int,
) -> DataFrame:
    """Like ``_join_old_and_new``, for a master that is written out in full.

    No columns can be pruned, so the string columns are packed into one for the sort.
    """
    packer = PackedColumns.of("_texts", master, but=[key, *match_column_names([key])])
    joined = _join_old_and_new(
        packer.pack(master),
        batch.select("*", packer.packed),
        key,
        prefer,
        spell_like,
        buckets,
    )
    for prefix in ("old_", "new_"):
        joined = packer.unpack(
            joined.withColumnRenamed(prefix + packer.name, packer.name), prefix
        )
    return joined


def upsert(
    master: DataFrame,
    batch: DataFrame,
    key: str,
    prefer: SortOrder,
    keep_key_spelling: bool = False,
    spell_like: SortOrder = (),
    watch: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite matching master rows with batch values (including nulls), insert new keys, and keep all other rows.

    Null keys never match, so rows with a null key are kept from both tables.

    A key takes its casing from the selected batch row, or from its first row ordered by ``spell_like`` if given. With
    ``keep_key_spelling``, keys already in the master keep their casing.

    With ``watch``, rows that are new or have changed in any of those columns get their old values in the struct
    ``previous``, which is null for all other rows.
    """
    columns = _data_columns(master, key)
    exprs = {name: f"if(new_{key} IS NULL, old_{name}, new_{name})" for name in columns}
    if keep_key_spelling:
        exprs[key] = f"coalesce(old_{key}, new_{key})"
    if watch:
        is_unchanged = " AND ".join(
            f"old_{name} <=> new_{name}" for name in (key, *watch)
        )
        previous_fields = ", ".join(f"old_{name} AS {name}" for name in watch)
        exprs["previous"] = (
            f"if(new_{key} IS NULL OR {is_unchanged}, NULL, struct({previous_fields}))"
        )
    joined = (_join_old_and_new_packed if buckets else _join_old_and_new)(
        master, batch, key, prefer, spell_like, buckets
    )
    merged = joined.selectExpr(*[f"{expr} AS {name}" for name, expr in exprs.items()])
    null_key_dfs = [
        df.filter(f"{key} IS NULL") for df in (master, batch) if df.schema[key].nullable
    ]
    return union_by_name([merged, *[df.selectExpr(*columns) for df in null_key_dfs]])


def compute_change_set(
    master: DataFrame, batch: DataFrame, key: str, prefer: SortOrder
) -> DataFrame:
    """Return the ``action`` that ``upsert`` would take for each key, and its ``changed_columns`` by exact comparison."""
    compared_columns = sorted(set(_data_columns(master, key)) - {key})
    diff_exprs = [
        f"if(old_{name} <=> new_{name}, NULL, '{name}')" for name in compared_columns
    ]
    in_master = isnotnull(f"old_{key}")
    in_batch = isnotnull(f"new_{key}")
    changed_columns = when(
        in_master & in_batch, F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")
    ).otherwise("")
    action = (
        when(~in_master, "inserted")
        .when(~in_batch, "not_sent")
        .when(col("changed_columns") != "", "updated")
        .otherwise("unchanged")
    )
    compared = _join_old_and_new(master, batch, key, prefer).withColumn(
        "changed_columns", changed_columns
    )
    return compared.select(
        coalesce(f"old_{key}", f"new_{key}").alias(key),
        action.alias("action"),
        "changed_columns",
    )
