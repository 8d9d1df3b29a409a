"""How values of the same rows differ between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.text import norm


def compare_versions(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row for each column: how many rows lost, gained or changed its value, and the mean change.

    Both versions have one row for each ``key``. All columns are counted in one pass
    over one join. ``compared``, ``only_before`` and ``only_after`` count rows and are
    the same on every line. Text compares ignoring case and trailing spaces.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        values = [(norm(c) if isinstance(rows.schema[c].dataType, T.StringType)
                   else F.nullif(F.col(c).cast("double"), F.lit(float("nan")))).alias(c) for c in columns]
        return rows.select(key, F.struct(*values).alias(name))

    pairs = side(before, "before").join(side(after, "after"), key, "full")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    counted = []
    for c in columns:
        old, new = F.col(f"before.{c}"), F.col(f"after.{c}")
        text = isinstance(before.schema[c].dataType, T.StringType)
        change = F.lit(None).cast("double") if text else F.round(F.avg(F.when(both, new - old)), 6)
        counted.append(F.struct(
            F.lit(c).alias("column_name"), F.count_if(both & old.isNull() & new.isNotNull()).alias("appeared"),
            F.count_if(both & old.isNotNull() & new.isNull()).alias("vanished"),
            F.count_if(both & (old != new)).alias("altered"), change.alias("mean_change")))
    rows = [F.count_if(both).alias("compared"), F.count_if(F.col("after").isNull()).alias("only_before"),
            F.count_if(F.col("before").isNull()).alias("only_after")]
    return (pairs.agg(*rows, F.array(*counted).alias("_columns"))
            .select("compared", "only_before", "only_after", F.inline("_columns"))
            .select("column_name", "compared", "only_before", "only_after",
                    "appeared", "vanished", "altered", "mean_change"))
