"""The effect of a measure that everyone below a cut gets and nobody above it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_at_cut(outcome: str, distance: str, side: Column) -> tuple[Column, Column]:
    """Height at distance 0 of the least-squares line through one side's rows, and its squared standard error.

    The height is NULL with fewer than two different distances, the error also with
    fewer than three rows. Both are built from plain aggregates.
    """
    x = F.when(side, F.col(distance))
    y = F.when(side, F.col(outcome).cast("double"))
    n, mean, spread = F.count(x), F.avg(x), F.regr_sxx(y, x)
    sloped = F.min(x) < F.max(x)
    height = F.when(sloped, F.regr_intercept(y, x))
    residual = F.greatest(F.regr_syy(y, x) - F.try_divide(F.pow(F.regr_sxy(y, x), F.lit(2)), spread), F.lit(0.0))
    error = F.try_divide(residual, n - 2) * (F.try_divide(F.lit(1.0), n) + F.try_divide(mean * mean, spread))
    return height, F.when(sloped & (n > 2), error)


def effect_at_cut(rows: DataFrame, by: Sequence[str], bandwidth: float, outcome: str = "retained",
                  distance: str = "distance") -> DataFrame:
    """Compare the rows just below a cut with those just above it, for each group.

    Those so near to each other differ in little but the measure. A line on each
    side allows for what the outcome owes to the distance itself; the gap between
    the lines at the cut is the effect. ``rows`` hold 0/1 in ``outcome``.
    """
    near = F.abs(distance) <= bandwidth
    below, above = near & (F.col(distance) < 0), near & (F.col(distance) >= 0)
    (low, low_error), (high, high_error) = (line_at_cut(outcome, distance, side) for side in (below, above))
    return rows.groupBy(*by).agg(
        F.count_if(below).alias("n_below"), F.count_if(above).alias("n_above"),
        F.avg(F.when(below, F.col(outcome))).alias("rate_below"),
        F.avg(F.when(above, F.col(outcome))).alias("rate_above"),
        F.round(low - high, 6).alias("effect"), F.round(F.sqrt(low_error + high_error), 6).alias("std_error"))
