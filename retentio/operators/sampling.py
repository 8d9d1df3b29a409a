"""Reproducible samples, splits and folds that do not depend on partitioning.

Each row gets a seeded hash of its key. An exact global index over the hash
order is built without a global sort: rows are counted per hash bucket (a small
table), bucket offsets are prefix sums over it, and rows are numbered within
their bucket. Taking the first n indices is then an exact, uniform sample
without replacement; the same seed and rows give the same result under any
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def hash_index(df: DataFrame, key: Sequence[str], seed: int, by: Sequence[str] = (),
               buckets: int = DEFAULT_BUCKETS, out: str = "_idx") -> DataFrame:
    """Add an exact 0-based index in seeded-hash order, restarting per ``by`` group."""
    by = list(by)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
    keyed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_b").orderBy("_h", *key)
    return (keyed.join(offsets, [*by, "_b"], "inner")
            .withColumn(out, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
            .drop("_h", "_b", "_off"))


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) distinct rows, unchanged, chosen uniformly by seed."""
    return hash_index(df, key, seed).filter(F.col("_idx") < n).drop("_idx")


def holdout_size(rows: int, fraction: float) -> int:
    """ceil((1 - fraction) * rows) computed in decimal, so 10 rows at 0.7 give 3."""
    share = Decimal(1) - Decimal(str(fraction))
    return int((share * rows).to_integral_value(rounding=ROUND_CEILING))


def holdout_split(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Add ``part``: exactly ceil((1 - fraction) n) rows 'test', the rest 'train'."""
    n_test = holdout_size(df.count(), fraction)
    return (hash_index(df, key, seed)
            .withColumn("part", F.when(F.col("_idx") < n_test, "test").otherwise("train"))
            .drop("_idx"))


def assign_folds(df: DataFrame, k: int, seed: int, key: Sequence[str], label: str) -> DataFrame:
    """Add ``fold`` in 0..k-1, stratified: per label value, fold sizes differ by at most 1."""
    return (hash_index(df, key, seed, by=[label])
            .withColumn("fold", F.pmod(F.col("_idx"), F.lit(k)).cast("int"))
            .drop("_idx"))


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in ``order`` (a top-n, so only n rows per task move)."""
    return df.orderBy(*order).limit(n)
