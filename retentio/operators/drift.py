"""How far two samples of the same quantity lie apart, for many quantities at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.ranking import prefix_sums, ratio

SIDES = ["before", "after"]


def compare_samples(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sizes, means and the Kolmogorov-Smirnov distance of two samples for each group.

    ``counts`` has one row for each group and ``value``, with how often each sample
    holds it in the columns ``before`` and ``after``; a missing value is NULL. The
    distance is the largest gap between the shares of both samples up to any one
    value, read off merged cumulative counts, so no sample is sorted whole. NULL in
    ``by`` is a group of its own.

    Returns for each side rows_*, n_* (values) and mean_*, then deviation_before
    (population) and ks. What lacks values on a side it needs is NULL.
    """
    # A struct also joins groups that hold a NULL.
    grouped = counts.select(F.struct(*by).alias("group"), "value", *SIDES)
    value, known = F.col("value"), F.col("value").isNotNull()
    sums = []
    for side in SIDES:
        n = F.when(known, F.col(side))
        sums += [F.sum(side).alias(f"rows_{side}"), F.coalesce(F.sum(n), F.lit(0)).alias(f"n_{side}"),
                 ratio(F.sum(value * n), F.sum(n)).alias(f"mean_{side}")]
    first = F.when(F.col("before") > 0, value)
    spread = ratio(F.sum(value * value * F.col("before")), F.sum(F.when(known, F.col("before"))))
    totals = grouped.groupBy("group").agg(*sums, spread.alias("_square"), (F.min(first) == F.max(first)).alias("_same"))
    # One value alone has no spread, whatever rounding says.
    deviation = F.when(F.col("_same"), 0.0).otherwise(
        F.sqrt(F.greatest(F.col("_square") - F.pow("mean_before", F.lit(2)), F.lit(0.0))))

    running = prefix_sums(grouped.filter(known), ["group"], "value", SIDES)
    share = [ratio(F.col(f"{side}_below") + F.col(side), F.col(f"{side}_total")) for side in SIDES]
    distance = running.groupBy("group").agg(F.max(F.abs(share[0] - share[1])).alias("ks"))
    measures = [f"{kind}_{side}" for side in SIDES for kind in ("rows", "n", "mean")]
    return (totals.withColumn("deviation_before", F.when(F.col("n_before") > 0, deviation))
            .join(distance, "group", "left").select("group.*", *measures, "deviation_before", "ks"))


def count_values(rows: DataFrame, columns: Sequence[str], later: F.Column) -> DataFrame:
    """How often each numeric column holds each value, in rows where ``later`` is false and true.

    One row for each column_name and value. A row becomes one short row for each
    column, and a partial aggregate counts these before they are shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return (rows.select(later.cast("int").alias("later"), F.explode(pairs).alias("pair"))
            .groupBy("pair.column_name", "pair.value")
            .agg(F.sum(1 - F.col("later")).alias("before"), F.sum("later").alias("after")))
