"""Score-side jobs: tiers of stored scores and their back-test.

Inputs are the stored score log and the enrolment records that followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.terms import term_order_of_code
from retentio.operators import evaluation as ev
from retentio.operators import scores, tiers
from retentio.operators.cohort import eligible_cohort
from retentio.sources.warehouse import load_sources

DEFAULT_TERM = "2024SP"
TIER_COLUMNS = ["student_id", "start_term", "home_college", "gateway_bridge", "score_1",
                "hc_percentile", "tier"]


def attach_actuals(spark: SparkSession, location: str) -> DataFrame:
    """Latest stored score per student-term with the actual next-term enrolment."""
    src = load_sources(spark, location)
    return scores.attach_actuals(src.score_history, src.student_terms)


def latest_scores(spark: SparkSession, location: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Each student's most recent stored score for a term."""
    src = load_sources(spark, location)
    return scores.latest_scores(src.score_history, term).select(
        "student_id", "start_term", "home_college", "score_1", "model_version", "scored_at")


def scored_tiers(spark: SparkSession, location: str, term: str | None = DEFAULT_TERM,
                 policy: str = "spring", approximate: bool = False) -> DataFrame:
    """Latest scores ranked within (term, college) and tiered by a policy."""
    src = load_sources(spark, location)
    latest = scores.latest_scores(src.score_history, term)
    return tiers.rank_and_tier(latest, tiers.tier_policy(spark, policy),
                               ["start_term", "home_college"], approximate=approximate)


def tier_scores(spark: SparkSession, location: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Percentiles within college and spring-policy tiers for a term's stored scores."""
    return scored_tiers(spark, location, term).select(*TIER_COLUMNS)


def tier_scores_fall_policy(spark: SparkSession, location: str, term: str = "2024FA") -> DataFrame:
    """Tiers under the fall policy (OH cut on the raw probability)."""
    return scored_tiers(spark, location, term, policy="fall").select(*TIER_COLUMNS)


def approx_percentile_tiers(spark: SparkSession, location: str,
                            term: str = DEFAULT_TERM) -> DataFrame:
    """Tiers from sketched percentiles (absolute error below 0.01)."""
    return scored_tiers(spark, location, term, approximate=True).select(*TIER_COLUMNS)


def tier_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Students per tier, per scored term and home college."""
    tiered = scored_tiers(spark, location, term=None)
    return tiers.tier_distribution(tiered, ["start_term", "home_college"])


def tier_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Actual retention per tier and college, per scored term."""
    src = load_sources(spark, location)
    actual = scores.attach_actuals(src.score_history, src.student_terms)
    tiered = scored_tiers(spark, location, term=None).select("student_id", "start_term", "tier")
    rows = actual.join(tiered, ["student_id", "start_term"], "left")
    return (rows.groupBy("start_term", "home_college", "tier")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.sum("retained").cast("bigint").alias("retained"),
                 F.avg("score_1").alias("mean_score"))
            .withColumn("rate", F.col("retained") / F.col("n"))
            .select("start_term", "home_college", "tier", "n", "retained", "rate", "mean_score"))


def _actuals(spark: SparkSession, location: str) -> DataFrame:
    src = load_sources(spark, location)
    return scores.attach_actuals(src.score_history, src.student_terms)


def classification_metrics(spark: SparkSession, location: str,
                           by: tuple[str, ...] = ("start_term", "home_college")) -> DataFrame:
    """Stored labels against actual retention per group."""
    return ev.classification_metrics(_actuals(spark, location), list(by))


def roc_auc(spark: SparkSession, location: str) -> DataFrame:
    """AUC of stored scores per scored term."""
    return ev.roc_auc(_actuals(spark, location), ["start_term"])


def confusion_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Actual-by-predicted counts per scored term."""
    return ev.confusion_matrix(_actuals(spark, location), ["start_term"])


def calibration_curve(spark: SparkSession, location: str) -> DataFrame:
    """Ten score bins over (0, 1] per scored term."""
    return ev.calibration_curve(_actuals(spark, location), ["start_term"])


def calibration_curve_data_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Nine score bins spanning each term's observed score range."""
    return ev.calibration_curve(_actuals(spark, location), ["start_term"], bounds="data")


def brier_skill(spark: SparkSession, location: str, rate: float = ev.REFERENCE_RATE) -> DataFrame:
    """Brier score, constant-forecast reference and skill per scored term."""
    return ev.brier_skill(_actuals(spark, location), ["start_term"], rate=rate)


def threshold_curves(spark: SparkSession, location: str) -> DataFrame:
    """ROC, precision, gain, lift and KS at every score threshold per term."""
    return ev.threshold_curves(_actuals(spark, location), ["start_term"])


def backtest(spark: SparkSession, location: str) -> DataFrame:
    """Headline metrics of stored scores against actual outcomes, per term."""
    return ev.backtest_metrics(_actuals(spark, location), ["start_term"])


def subgroup_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Quality per gender and per ethnicity on the evaluation set."""
    src = load_sources(spark, location)
    actual = scores.attach_actuals(src.score_history, src.student_terms)
    st = src.student_terms
    demo = (st.groupBy("student_id", "term_order")
            .agg(F.min(F.lower(F.trim("gender"))).alias("gender"),
                 F.min(F.lower(F.trim("ethnicity"))).alias("ethnicity")))
    rows = (actual.withColumn("term_order", term_order_of_code("start_term"))
            .join(demo, ["student_id", "term_order"], "left"))
    return ev.subgroup_metrics(rows, ["start_term"], ["gender", "ethnicity"])


def unscored_students(spark: SparkSession, location: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Eligible students of a term with no stored score yet."""
    src = load_sources(spark, location)
    return without_score(src.student_terms, src.degrees, src.score_history, term)


def without_score(student_terms: DataFrame, degrees: DataFrame, score_history: DataFrame, term: str) -> DataFrame:
    elig = eligible_cohort(student_terms, degrees, [term])
    scored = scores.latest_scores(score_history, term).select("student_id")
    return (elig.join(scored, "student_id", "left_anti")
            .select("student_id", "start_term", "home_college"))



# ---------------------------------------------------------------------------
# Independent DuckDB statements for these jobs, over views named after the
# source relations. The latest score is picked with row_number, ranks with
# rank(), and AUC and threshold counts by brute force over pairs.

LATEST_SCORES_CTE = r"""
sh AS (SELECT student_id, upper(regexp_replace(start_term, '\s', '', 'g')) AS start_term,
              upper(rtrim(home_college)) AS home_college, gateway_bridge, score_1, predicted_label,
              model_version, lower(rtrim(model_version)) AS mv, scored_at FROM score_history),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id, start_term
                                        ORDER BY scored_at DESC, mv DESC, score_1 DESC) AS rn FROM sh),
latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

ACTUALS_CTE = LATEST_SCORES_CTE + r""",
nx AS (SELECT *, CASE WHEN start_term LIKE '%SP' THEN (CAST(left(start_term, 4) AS INTEGER) - 1) * 100 + 3 + 99
                      WHEN start_term LIKE '%FA' THEN CAST(left(start_term, 4) AS INTEGER) * 100 + 2 + 1 END AS nxt
       FROM latest),
enr AS (SELECT DISTINCT student_id, term_order FROM student_terms
        WHERE lower(rtrim(enrolled)) = 'yes' AND lower(rtrim(instructional_area)) = 'semester credit'),
a AS (SELECT l.student_id, l.start_term, l.home_college, l.gateway_bridge, l.score_1, l.predicted_label,
             CASE WHEN e.student_id IS NULL THEN 0 ELSE 1 END AS retained
      FROM nx l LEFT JOIN enr e ON e.student_id = l.student_id AND e.term_order = l.nxt
      WHERE l.nxt IN (SELECT DISTINCT term_order FROM student_terms))
"""

ATTACH_ACTUALS_SQL = "WITH " + ACTUALS_CTE + " SELECT * FROM a"

LATEST_SCORES_SQL = ("WITH " + LATEST_SCORES_CTE + " SELECT student_id, start_term, home_college, "
                     "score_1, model_version, scored_at FROM latest WHERE start_term = '2024SP'")


def _tier_sql(term: str, fall: bool) -> str:
    """Tiers of one term's latest scores: rank() plus half the ties, over the college count."""
    first, second = [], []
    for college, (cut1, cut2) in tiers.SPRING_CUTS.items():
        value = "hc_percentile"
        if fall and college in tiers.FALL_SCORE_CUTS:
            value, (cut1, cut2) = "score_1", tiers.FALL_SCORE_CUTS[college]
        first.append(f"WHEN home_college = '{college}' AND {value} < {cut1} THEN 'Tier 1'")
        second.append(f"WHEN home_college = '{college}' AND {value} < {cut2} THEN 'Tier 2'")
    return ("WITH " + LATEST_SCORES_CTE + f""",
t AS (SELECT * FROM latest WHERE start_term = '{term}'),
p AS (SELECT *, CASE WHEN home_college IS NULL THEN NULL ELSE
        (rank() OVER (PARTITION BY home_college ORDER BY score_1)
         + (count(*) OVER (PARTITION BY home_college, score_1) - 1) / 2.0)
        / count(*) OVER (PARTITION BY home_college) END AS hc_percentile FROM t)
SELECT student_id, start_term, home_college, gateway_bridge, score_1, hc_percentile,
       CASE WHEN gateway_bridge = 1 THEN 'Tier 1' {' '.join(first)} {' '.join(second)}
            ELSE 'Tier 3' END AS tier
FROM p""")


TIER_SCORES_SQL = _tier_sql("2024SP", fall=False)
TIER_SCORES_FALL_POLICY_SQL = _tier_sql("2024FA", fall=True)

CLASSIFICATION_METRICS_SQL = "WITH " + ACTUALS_CTE + """,
c AS (SELECT start_term, home_college,
             sum(CASE WHEN predicted_label = 1 AND retained = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
             sum(CASE WHEN predicted_label = 1 AND retained = 0 THEN 1 ELSE 0 END)::DOUBLE AS fp,
             sum(CASE WHEN predicted_label = 0 AND retained = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn,
             sum(CASE WHEN predicted_label = 0 AND retained = 1 THEN 1 ELSE 0 END)::DOUBLE AS fn
      FROM a GROUP BY 1, 2),
m AS (SELECT *, tp + fp + tn + fn AS n,
             (tp + tn) / (tp + fp + tn + fn) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / ((tp + fp + tn + fn) * (tp + fp + tn + fn)) AS pe,
             CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
                  THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
      FROM c)
SELECT start_term, home_college, CAST(n AS BIGINT) AS n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN pe <> 1 THEN (accuracy - pe) / (1 - pe) END AS kappa, mcc
FROM m
"""

ROC_AUC_SQL = "WITH " + ACTUALS_CTE + """,
pos AS (SELECT start_term, score_1 FROM a WHERE retained = 1),
neg AS (SELECT start_term, score_1 FROM a WHERE retained = 0),
auc AS (SELECT pos.start_term,
               avg(CASE WHEN pos.score_1 > neg.score_1 THEN 1.0 WHEN pos.score_1 = neg.score_1 THEN 0.5 ELSE 0.0 END) AS auc
        FROM pos JOIN neg USING (start_term) GROUP BY 1)
SELECT c.start_term, c.positives, c.negatives, auc.auc
FROM (SELECT start_term, sum(retained) AS positives, count(*) - sum(retained) AS negatives FROM a GROUP BY 1) c
LEFT JOIN auc USING (start_term)
"""

CONFUSION_MATRIX_SQL = "WITH " + ACTUALS_CTE + """
SELECT start_term, retained AS actual,
       sum(CASE WHEN predicted_label = 0 THEN 1 ELSE 0 END) AS pred_0,
       sum(CASE WHEN predicted_label = 1 THEN 1 ELSE 0 END) AS pred_1
FROM a GROUP BY 1, 2
"""

BRIER_SKILL_SQL = "WITH " + ACTUALS_CTE + """,
b AS (SELECT start_term, count(*) AS n, avg((score_1 - retained) ^ 2) AS brier,
             avg((0.61 - retained) ^ 2) AS brier_reference FROM a GROUP BY 1)
SELECT start_term, n, brier, brier_reference,
       CASE WHEN brier_reference <> 0 THEN 1 - brier / brier_reference END AS brier_skill FROM b
"""

CALIBRATION_CURVE_SQL = "WITH " + ACTUALS_CTE + """,
terms AS (SELECT DISTINCT start_term FROM a),
bins AS (SELECT terms.start_term, b.range::INTEGER AS bin,
                b.range * ((1.0 - 0.0) / 10) AS bin_lo,
                CASE WHEN b.range = 9 THEN 1.0 ELSE (b.range + 1) * ((1.0 - 0.0) / 10) END AS bin_hi
         FROM terms, range(0, 10) b)
SELECT bins.start_term, bins.bin, bins.bin_lo, bins.bin_hi, count(a.score_1) AS n,
       avg(a.score_1) AS mean_score, avg(a.retained) AS mean_outcome
FROM bins LEFT JOIN a ON a.start_term = bins.start_term AND a.score_1 > bins.bin_lo AND a.score_1 <= bins.bin_hi
GROUP BY 1, 2, 3, 4
"""

THRESHOLD_CURVES_SQL = "WITH " + ACTUALS_CTE + """,
tot AS (SELECT start_term, sum(retained)::DOUBLE AS p, (count(*) - sum(retained))::DOUBLE AS nn FROM a GROUP BY 1),
th AS (SELECT DISTINCT start_term, score_1 AS threshold FROM a),
f AS (SELECT th.start_term, th.threshold, count(*) AS flagged, sum(a.retained) AS tp
      FROM th JOIN a ON a.start_term = th.start_term AND a.score_1 >= th.threshold GROUP BY 1, 2)
SELECT f.start_term, f.threshold, f.flagged, f.tp, f.flagged - f.tp AS fp,
       CASE WHEN p > 0 THEN f.tp / p END AS tpr, CASE WHEN nn > 0 THEN (f.flagged - f.tp) / nn END AS fpr,
       f.tp / f.flagged AS precision,
       CASE WHEN p > 0 THEN (f.tp / f.flagged) / (p / (p + nn)) END AS lift,
       CASE WHEN p > 0 AND nn > 0 THEN f.tp / p - (f.flagged - f.tp) / nn END AS ks
FROM f JOIN tot USING (start_term)
"""

TIER_DISTRIBUTION_SQL = "WITH " + LATEST_SCORES_CTE + """,
p AS (SELECT *, CASE WHEN home_college IS NULL THEN NULL ELSE
        (rank() OVER (PARTITION BY start_term, home_college ORDER BY score_1)
         + (count(*) OVER (PARTITION BY start_term, home_college, score_1) - 1) / 2.0)
        / count(*) OVER (PARTITION BY start_term, home_college) END AS hc_percentile FROM latest),
cuts(c, t1, t2) AS (VALUES ('DA', 0.22, 0.55), ('HW', 0.16, 0.54), ('KK', 0.16, 0.54), ('MX', 0.05, 0.29),
                          ('OH', 0.16, 0.54), ('TR', 0.14, 0.87), ('WR', 0.09, 0.32)),
t AS (SELECT p.*, CASE WHEN gateway_bridge = 1 THEN 'Tier 1' WHEN hc_percentile < t1 THEN 'Tier 1'
                       WHEN hc_percentile < t2 THEN 'Tier 2' ELSE 'Tier 3' END AS tier
      FROM p LEFT JOIN cuts ON cuts.c = p.home_college)
SELECT start_term, home_college, tier, count(*) AS students FROM t GROUP BY 1, 2, 3
"""
