"""A classifier for categorical data that is trained with a single aggregation and stored as a regular table.

It counts labels in increasingly specific contexts, such as all rows, then one product, then one line. Each context's
label distribution is smoothed towards its parent's, so rare or unseen contexts back off to a broader one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    lower,
    posexplode,
    product,
    when,
    xxhash64,
)

from portledger.operators.dedup import one_per_key
from portledger.operators.joins import disable_broadcast

MODEL_TYPES = {
    "level": "int",
    "context": "bigint",
    "label": "string",
    "count": "bigint",
}


@dataclass(frozen=True)
class FrequencyModel:
    """A label frequency classifier with hierarchical smoothing.

    ``contexts`` lists groups of string columns from broadest to most specific. Values are case-insensitive and null
    is its own category. ``smoothing`` is the pseudo-count, in rows, given to the parent context's distribution.
    """

    contexts: Sequence[Sequence[str]]
    smoothing: float = 1.0

    def fit(self, train_df: DataFrame, label_column: str) -> DataFrame:
        """Return the model table, with the count of each label in each context. Level 0 is the global context."""
        contexts = posexplode(self._context_ids()).alias("level", "context")
        return (
            train_df.select(contexts, col(label_column).alias("label"))
            .groupBy("level", "context", "label")
            .count()
        )

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``prediction`` and its probability as ``confidence`` (null for an empty model).

        The recursive smoothing expands to a weighted sum of a label's counts across all levels, which is computed
        once per distinct combination of contexts.
        """
        df = df.withColumn("_contexts", self._context_ids())
        keys = ["level", "context"]
        levels = (
            df.select("_contexts")
            .distinct()
            .select("*", posexplode("_contexts").alias(*keys))
        )
        levels = levels.join(
            disable_broadcast(model.groupBy(keys).agg(F.sum("count").alias("total"))),
            keys,
        )
        smoothed_total = col("total") + when(
            col("level") > 0, self.smoothing
        ).otherwise(0)
        deeper_levels = (
            Window.partitionBy("_contexts")
            .orderBy("level")
            .rowsBetween(1, Window.unboundedFollowing)
        )
        backoff_weight = coalesce(
            product(self.smoothing / smoothed_total).over(deeper_levels), lit(1.0)
        )
        weighted_counts = levels.withColumn(
            "weight", backoff_weight / smoothed_total
        ).join(model, keys)
        confidence = F.round(F.sum(col("weight") * col("count")), 12).alias(
            "confidence"
        )
        scored = weighted_counts.groupBy(
            "_contexts", col("label").alias("prediction")
        ).agg(confidence)
        predictions = one_per_key(
            scored, ["_contexts"], [desc("confidence"), "prediction"]
        )
        return df.join(predictions, "_contexts", "left").drop("_contexts")

    def _context_ids(self) -> Column:
        return array(*map(_context_hash, [(), *self.contexts]))


def _context_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns`` with a null flag for each, because Spark's hash alone ignores the position of nulls."""
    return xxhash64(
        lit(0), *[part for name in columns for part in (isnull(name), lower(name))]
    )
