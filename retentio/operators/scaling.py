"""Z-scores of the five test scores, with statistics that can be stored and reused.

Statistics are one row (mean and population standard deviation per test), so
applying them is a broadcast of a single row. A standard deviation of 0 is
taken as 1; NULL values stay NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.schemas import TEST_COLUMNS


def fit_scaler(df: DataFrame, cols: Sequence[str] = TEST_COLUMNS) -> DataFrame:
    """One row with ``<col>_mean`` and ``<col>_std`` (population) per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return df.agg(*aggs)


def apply_scaler(df: DataFrame, stats: DataFrame, cols: Sequence[str] = TEST_COLUMNS,
                 suffix: str = "_scaled") -> DataFrame:
    """Add ``<col><suffix>`` = (value - mean) / std, with std 0 taken as 1."""
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        std = F.when(F.col(f"{c}_std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}_std"))
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - F.col(f"{c}_mean")) / std)
    return out.drop(*[f"{c}_{s}" for c in cols for s in ("mean", "std")])


def scaled_test_scores(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Scaled test scores and ``max_placement_score``, the best non-NULL scaled score."""
    stats = stats if stats is not None else fit_scaler(df)
    out = apply_scaler(df, stats)
    return out.withColumn("max_placement_score", F.greatest(*[f"{c}_scaled" for c in TEST_COLUMNS]))
