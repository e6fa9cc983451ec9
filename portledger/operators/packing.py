"""Pack many short string columns into a single column for shuffles and sorts.

In a shuffled row, each string takes at least 16 bytes regardless of its length, and the offsets compress poorly.
Inventory rows consist mostly of short strings that are not used as join keys.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

# By default, the JSON parser rejects strings over 20 million characters and returns nulls instead of failing.
_PARSE_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class PackedColumns:
    """String ``columns`` packed into the column ``name``. Packed values are equal iff all their strings are equal."""

    name: str
    columns: Sequence[str]

    @classmethod
    def of(cls, name: str, df: DataFrame, but: Collection[str] = ()) -> PackedColumns:
        """Create an instance covering all string columns of ``df`` except those in ``but``."""
        return cls(
            name,
            [
                column
                for column, dtype in df.dtypes
                if dtype == "string" and column not in but
            ],
        )

    @property
    def packed(self) -> Column:
        quoted_columns = ", ".join(f"`{column}`" for column in self.columns)
        return expr(f"to_json(CAST(array({quoted_columns}) AS array<string>))").alias(
            self.name
        )

    def pack(self, df: DataFrame) -> DataFrame:
        return df.select("*", self.packed).drop(*self.columns)

    def unpack(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Restore the packed columns at the end of the schema. They are null where an outer join found no match."""
        parsed_df = df.withColumn(
            self.name, from_json(self.name, "array<string>", _PARSE_OPTIONS)
        )
        column_exprs = [
            f"get(`{self.name}`, {index}) AS `{prefix}{column}`"
            for index, column in enumerate(self.columns)
        ]
        return parsed_df.selectExpr(f"* EXCEPT (`{self.name}`)", *column_exprs)
