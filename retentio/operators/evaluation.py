"""Quality of scores and labels against actual outcomes.

Every metric is an aggregate over the evaluation rows grouped by the caller's
columns. Curves (AUC, thresholds) use the per-score count table and the
two-level prefix sums of ``ranking``, so they are exact without sorting a
whole term in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.bins import edges_array, right_closed_bin
from retentio.operators.ranking import count_by, prefix_sums, ratio

# The hand-set retention rate used as the constant reference forecast.
REFERENCE_RATE = 0.61


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "retained",
                     prediction: str = "predicted_label") -> DataFrame:
    """tp, fp, tn, fn of a 0/1 prediction per group (positive class 1)."""
    y, p = F.col(label), F.col(prediction)

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return df.groupBy(*by).agg(cnt((p == 1) & (y == 1)).alias("tp"),
                               cnt((p == 1) & (y == 0)).alias("fp"),
                               cnt((p == 0) & (y == 0)).alias("tn"),
                               cnt((p == 0) & (y == 1)).alias("fn"))


def metric_columns(prefix: str = "") -> dict[str, F.Column]:
    """Accuracy, precision, recall, F1, kappa and MCC from tp/fp/tn/fn columns."""
    tp, fp, tn, fn = (F.col(f"{prefix}{c}").cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    accuracy = ratio(tp + tn, n)
    pe = ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    return {
        "accuracy": accuracy,
        "precision": precision,
        "recall": recall,
        "f1": ratio(2 * precision * recall, precision + recall),
        "kappa": ratio(accuracy - pe, 1 - pe),
        "mcc": ratio(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))),
    }


def classification_metrics(df: DataFrame, by: Sequence[str], label: str = "retained",
                           prediction: str = "predicted_label") -> DataFrame:
    """n, accuracy, precision, recall, F1, kappa and MCC per group."""
    m = metric_columns()
    counts = confusion_counts(df, by, label, prediction)
    return counts.select(*by, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
                         .cast("bigint").alias("n"),
                         *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1",
                                                   "kappa", "mcc")])


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "retained",
            score: str = "score_1") -> DataFrame:
    """Positives, negatives and AUC per group; ties count one half.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    """
    counts = count_by(df.filter(F.col(score).isNotNull()), by, score, label)
    cum = prefix_sums(counts, by, score, ["_neg"])
    part = F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))
    agg = cum.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                               F.sum(part).alias("_area"))
    return agg.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      ratio(F.col("_area"), F.col("positives") * F.col("negatives")).alias("auc"))


def confusion_matrix(df: DataFrame, by: Sequence[str], label: str = "retained",
                     prediction: str = "predicted_label") -> DataFrame:
    """Rows per actual value present, with counts of predictions 0 and 1."""
    p = F.col(prediction)
    return (df.groupBy(*by, F.col(label).cast("int").alias("actual"))
            .agg(F.sum(F.when(p == 0, 1).otherwise(0)).cast("bigint").alias("pred_0"),
                 F.sum(F.when(p == 1, 1).otherwise(0)).cast("bigint").alias("pred_1")))


def _bins_table(bounds: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """One row per group and bin with bin_lo/bin_hi from ``_edges``."""
    return (bounds.select(*by, "_edges", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin"))
            .select(*by, F.col("bin").cast("int"),
                    F.element_at("_edges", F.col("bin") + 1).alias("bin_lo"),
                    F.element_at("_edges", F.col("bin") + 2).alias("bin_hi")))


def calibration_curve(df: DataFrame, by: Sequence[str], label: str = "retained",
                      score: str = "score_1", bins: int = 10,
                      bounds: str = "unit") -> DataFrame:
    """Mean score and mean outcome per right-closed score bin, all bins present.

    ``bounds='unit'``: ten bins over (0, 1]. ``bounds='data'``: ``bins`` edges
    from each group's smallest to largest score, so ``bins - 1`` bins, and rows
    at the minimum fall in no bin. Groups are few, such as terms: their edges are
    sent to the rows.
    """
    if bounds == "unit":
        k = bins
        groups = df.select(*by).distinct().withColumn("_edges", edges_array(0.0, 1.0, k))
        edged = df.withColumn("_edges", edges_array(0.0, 1.0, k))
    elif bounds == "data":
        k = bins - 1
        groups = (df.groupBy(*by).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
                  .withColumn("_edges", edges_array("_lo", "_hi", k)).drop("_lo", "_hi"))
        edged = df.join(F.broadcast(groups), list(by))
    else:
        raise ValueError(f"unknown bounds {bounds!r}")
    binned = (edged.withColumn("bin", right_closed_bin(score, F.col("_edges"), k))
              .filter(F.col("bin").isNotNull())
              .groupBy(*by, "bin")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                   F.avg(score).alias("mean_score"),
                   F.avg(F.col(label).cast("double")).alias("mean_outcome")))
    return (_bins_table(groups, by, k).join(binned, [*by, "bin"], "left")
            .select(*by, "bin", "bin_lo", "bin_hi",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_score",
                    "mean_outcome"))


def brier_skill(df: DataFrame, by: Sequence[str], label: str = "retained",
                score: str = "score_1", rate: float | None = REFERENCE_RATE) -> DataFrame:
    """Brier score, the Brier score of a constant forecast, and the skill over it.

    ``rate`` None uses each group's own outcome rate as the constant forecast.
    """
    y = F.col(label).cast("double")
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                              F.avg(F.pow(F.col(score) - y, 2)).alias("brier"),
                              F.avg(y).alias("_rate"), F.avg(y * y).alias("_y2"))
    if rate is not None:
        agg = agg.join(df.groupBy(*by).agg(F.avg(F.pow(F.lit(float(rate)) - y, 2)).alias("_ref")),
                       list(by)) if by else agg.crossJoin(
            df.agg(F.avg(F.pow(F.lit(float(rate)) - y, 2)).alias("_ref")))
        ref = F.col("_ref")
    else:
        # mean((r - y)^2) with r the group's own mean: r^2 - 2 r mean(y) + mean(y^2)
        r = F.col("_rate")
        ref = r * r - 2 * r * F.col("_rate") + F.col("_y2")
    return agg.select(*by, "n", "brier", ref.alias("brier_reference"),
                      (F.lit(1.0) - ratio(F.col("brier"), ref)).alias("brier_skill"))


def threshold_curves(df: DataFrame, by: Sequence[str], label: str = "retained",
                     score: str = "score_1") -> DataFrame:
    """ROC, precision, gain, lift and KS at each distinct score threshold.

    flagged = rows with score >= t; tp the flagged positives.
    """
    counts = count_by(df.filter(F.col(score).isNotNull()), by, score, label)
    cum = prefix_sums(counts, by, score, ["_pos", "_neg"])
    P, N = F.col("_pos_total"), F.col("_neg_total")
    tp = P - F.col("_pos_below")
    fp = N - F.col("_neg_below")
    flagged = tp + fp
    tpr, fpr = ratio(tp, P), ratio(fp, N)
    precision = ratio(tp, flagged)
    return cum.select(*by, F.col(score).alias("threshold"), flagged.cast("bigint").alias("flagged"),
                      tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                      tpr.alias("tpr"), fpr.alias("fpr"), precision.alias("precision"),
                      ratio(precision, ratio(P, P + N)).alias("lift"), (tpr - fpr).alias("ks"))


def backtest_metrics(df: DataFrame, by: Sequence[str], label: str = "retained",
                     score: str = "score_1", prediction: str = "predicted_label",
                     rate: float = REFERENCE_RATE) -> DataFrame:
    """Headline metrics per group: rates, accuracy, precision, recall, AUC, Brier, skill."""
    m = metric_columns()
    counts = confusion_counts(df, by, label, prediction)
    y = F.col(label).cast("double")
    extra = df.groupBy(*by).agg(F.avg(y).alias("actual_rate"),
                                F.avg(F.pow(F.col(score) - y, 2)).alias("brier"),
                                F.avg(F.pow(F.lit(rate) - y, 2)).alias("brier_reference"))
    auc = roc_auc(df, by, label, score).select(*by, "auc")
    joined = counts.join(extra, list(by)).join(auc, list(by), "left")
    return joined.select(
        *by, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint").alias("n"),
        "actual_rate", m["accuracy"].alias("accuracy"), m["precision"].alias("precision"),
        m["recall"].alias("recall"), "auc", "brier", "brier_reference",
        (F.lit(1.0) - ratio(F.col("brier"), F.col("brier_reference"))).alias("brier_skill"))


def subgroup_metrics(df: DataFrame, by: Sequence[str], attributes: Sequence[str],
                     label: str = "retained", score: str = "score_1",
                     prediction: str = "predicted_label") -> DataFrame:
    """Quality per value of each attribute column (rows unpivoted to attribute/value)."""
    long = df.select(*by, label, score, prediction,
                     F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"),
                                                  F.col(a).cast("string").alias("value"))
                                         for a in attributes])).alias("_av"))
    y = F.col(label).cast("double")
    return (long.groupBy(*by, F.col("_av.attribute").alias("attribute"),
                         F.col("_av.value").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.avg(y).alias("actual_rate"), F.avg(score).alias("mean_score"),
                 F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
                 F.avg(F.pow(F.col(score) - y, 2)).alias("brier")))
