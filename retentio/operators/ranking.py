"""Exact ranks and cumulative counts over a score, without one task per group.

A plain window partitioned by college sorts all of a college's rows in one
task, and one college may hold a third of a term. Instead, rows are first
counted per (group, score) with a map-side partial aggregate; cumulative counts
then run over that count table in two levels: block totals per group (blocks
are score ranges), and within-block prefixes partitioned by (group, block).
Each window partition stays small however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCKS = 1024


def prefix_sums(counts: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Add ``<v>_below`` (sum of v over strictly smaller ``order``) and ``<v>_total``.

    ``counts`` has one row per (by..., order). Blocks are ``floor(order *
    blocks)``, a monotone bucketing that balances scores in [0, 1]; any other
    range is still exact, only less balanced.
    """
    by = list(by)
    blk = F.floor(F.col(order) * F.lit(blocks)).cast("long")
    c = counts.withColumn("_blk", blk)
    totals = c.groupBy(*by, "_blk").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    totals = totals.select(
        *by, "_blk",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_bb_{v}") for v in values],
        *[F.sum(f"_bt_{v}").over(whole).alias(f"{v}_total") for v in values])
    inside = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = c.join(totals, [*by, "_blk"], "inner")
    for v in values:
        out = out.withColumn(f"{v}_below",
                             F.col(f"_bb_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)))
    return out.drop("_blk", *[f"_bb_{v}" for v in values])


def percentile_rank(df: DataFrame, score: str, by: Sequence[str], out: str = "percentile",
                    blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Average rank of ``score`` within ``by`` divided by the group's non-NULL count.

    Ascending, lowest = 1, ties share the mean of their ranks, so values lie in
    (0, 1]. NULL score or NULL group value gives NULL.
    """
    by = list(by)
    valid = F.col(score).isNotNull()
    for b in by:
        valid = valid & F.col(b).isNotNull()
    counts = (df.filter(valid).groupBy(*by, score)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = prefix_sums(counts, by, score, ["_n"], blocks)
    pct = ((F.col("_n_below") + (F.col("_n") + F.lit(1)) / F.lit(2.0)) / F.col("_n_total"))
    ranks = ranked.select(*by, score, pct.cast("double").alias(out))
    return df.join(ranks, [*by, score], "left")


def approx_percentile_rank(df: DataFrame, score: str, by: Sequence[str], out: str = "percentile",
                           grid: int = 200, accuracy: int = 20000) -> DataFrame:
    """Percentile within groups from a quantile sketch, absolute error below 0.01.

    Per group, ``percentile_approx`` (a mergeable sketch built in the partial
    aggregate, so no group is sorted in one task) gives ``grid + 1`` quantiles
    with rank error ``1 / accuracy``. A score's percentile is the mid-point of
    the quantile positions below and at it, plus the exact ``1 / (2 n)`` term of
    the average-rank formula. The grid step (1/200) bounds the error by about
    0.0075 for any distribution, ties included.
    """
    by = list(by)
    if not by:
        raise ValueError("approx_percentile_rank needs at least one group column")
    valid = F.col(score).isNotNull()
    for b in by:
        valid = valid & F.col(b).isNotNull()
    qs = [i / grid for i in range(grid + 1)]
    sketch = (df.filter(valid).groupBy(*by)
              .agg(F.percentile_approx(score, qs, accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("_gn")))
    s = F.col(score)
    below = F.size(F.filter("_q", lambda v: v < s))
    at_or_below = F.size(F.filter("_q", lambda v: v <= s))
    est = (below + at_or_below).cast("double") / F.lit(2.0 * grid) + F.lit(0.5) / F.col("_gn")
    pct = F.when(valid, F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0)))
    # One sketch for each group, of which there are as many as terms and colleges.
    return (df.join(F.broadcast(sketch), by, "left")
            .withColumn(out, pct.cast("double")).drop("_q", "_gn"))


def count_by(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives of a 0/1 ``label`` per (by..., score)."""
    return (df.groupBy(*by, score)
            .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
                 F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg")))


def ratio(num: Column, den: Column) -> Column:
    """num / den in double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
