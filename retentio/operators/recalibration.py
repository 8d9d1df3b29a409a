"""Correcting stored scores by how earlier scores turned out."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recalibrate(scored: DataFrame, past: DataFrame, label: str = "retained", score: str = "score_1") -> DataFrame:
    """Add ``calibrated``: the share of ``past`` rows with such a score whose ``label`` is 1.

    The shares come from isotonic regression: of all curves that never fall as the
    score rises, the one with the least squared error. Between two scores of the
    past it is a straight line, beyond them it is level. Past rows are first counted
    by score, so the fit sees one row for each different score; scores are stored
    to four places, which bounds them. NULL for scores outside [0, 1], or without past rows.
    """
    valid = F.col(score).between(0, 1)
    counts = (past.filter(valid).groupBy(F.col(score).alias("_score"))
              .agg(F.avg(label).alias("_share"), F.count("*").cast("double").alias("_weight"))).checkpoint()
    if counts.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="_score", labelCol="_share", weightCol="_weight",
                               predictionCol="_curve").fit(counts)
    read = curve.transform(scored.withColumn("_score", F.when(valid, F.col(score)).otherwise(0.0)))
    return read.withColumn("calibrated", F.when(valid, F.col("_curve"))).drop("_score", "_curve")
