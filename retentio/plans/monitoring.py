"""Jobs that watch predictors, scores and tiers move between terms and scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.text import code, code_literal, norm, upper_code
from retentio.operators import drift, restatements, tiers
from retentio.operators.modeling import spring_roles
from retentio.operators.ranking import percentile_rank, ratio
from retentio.operators.scaling import scaled_test_scores
from retentio.plans.backtesting import frozen_rows
from retentio.plans.features import build_features, spring_spec
from retentio.sources.schemas import FEATURE_COLUMNS
from retentio.sources.warehouse import load_sources


def feature_drift(spark: SparkSession, location: str, current: str = "2024SP") -> DataFrame:
    """How far each predictor of a spring has moved from the three springs its model is trained on."""
    rows = scaled_test_scores(build_features(load_sources(spark, location), spring_spec(current)))
    predictors = spring_roles([c for c in rows.columns if not c.endswith("_scaled")]).predictors
    # Few rows, read several times below.
    counts = drift.count_values(rows, predictors, F.col("start_term") == code_literal(current)).checkpoint()
    moved = drift.compare_samples(counts, ["column_name"])

    def missing(side: str) -> F.Column:
        return ratio(F.col(f"rows_{side}") - F.col(f"n_{side}"), F.col(f"rows_{side}"))

    return moved.select(
        "column_name", missing("before").alias("missing_train"), missing("after").alias("missing_current"),
        F.col("mean_before").alias("mean_train"), F.col("mean_after").alias("mean_current"),
        ratio(F.col("mean_after") - F.col("mean_before"), F.col("deviation_before")).alias("shift"), "ks")


def feature_restatements(spark: SparkSession, location: str, term: str = "2024SP") -> DataFrame:
    """How many students' predictors differ today from those frozen when a spring was scored."""
    fresh = build_features(load_sources(spark, location), spring_spec(term)).filter(
        F.col("start_term") == code_literal(term))
    columns = [c for c in FEATURE_COLUMNS if c not in ("student_id", "start_term", "retained")]
    changed = restatements.compare_versions(frozen_rows(spark, location, term), fresh, "student_id", columns)
    return changed.withColumnsRenamed({"only_before": "frozen_only", "only_after": "fresh_only"})


def scoring_rows(score_history: DataFrame) -> DataFrame:
    """Stored scores in canonical form, each once; rows without a score are left out."""
    return (score_history.filter(F.col("score_1").isNotNull())
            .select("student_id", code("start_term").alias("start_term"),
                    upper_code("home_college").alias("home_college"), "gateway_bridge", "score_1",
                    norm("model_version").alias("model_version"), "scored_at").distinct())


def score_drift(spark: SparkSession, location: str) -> DataFrame:
    """Each college's scores in a term's main scoring run beside those of its late runs.

    The rows scored on one day are a run, and a term's first run is its main one.
    """
    rows = scoring_rows(load_sources(spark, location).score_history).withColumn("day", F.to_date("scored_at"))
    # One row for each scored term.
    main = F.broadcast(rows.groupBy("start_term").agg(F.min("day").alias("main_day")))
    late = (F.col("day") > F.col("main_day")).cast("int")
    by = ["start_term", "home_college"]
    counts = rows.join(main, "start_term").groupBy(*by, F.col("score_1").alias("value")).agg(
        F.sum(1 - late).alias("before"), F.sum(late).alias("after"))
    return drift.compare_samples(counts, by).select(
        *by, F.col("n_before").alias("n_main"), F.col("n_after").alias("n_late"),
        F.col("mean_before").alias("mean_main"), F.col("mean_after").alias("mean_late"), "ks")


def tier_stability(spark: SparkSession, location: str) -> DataFrame:
    """How many students who were scored again in a term got another support tier by it.

    Each term's students are ranked twice as complete lists, by their earliest and
    by their latest score.
    """
    rows = scoring_rows(load_sources(spark, location).score_history)
    score = F.struct("scored_at", "model_version", "score_1", "home_college", "gateway_bridge")
    both = rows.groupBy("student_id", "start_term").agg(
        F.min(score).alias("before"), F.max(score).alias("after"),
        (F.min("model_version") != F.max("model_version")).alias("rescored"))
    fields = ["score_1", "home_college", "gateway_bridge"]
    ranked = both.select("student_id", "start_term", "rescored", *[
        F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in drift.SIDES for name in fields])
    policy = tiers.tier_policy(spark, "spring")
    for side in drift.SIDES:
        score, college, override = (f"{name}_{side}" for name in fields)
        ranked = percentile_rank(ranked, score, ["start_term", college], f"percentile_{side}")
        ranked = tiers.assign_tiers(ranked, policy, college, f"percentile_{side}", score, override)
        ranked = ranked.withColumnRenamed("tier", f"tier_{side}")
    changed = F.col("rescored") & (F.col("tier_before") != F.col("tier_after"))
    return ranked.groupBy("start_term").agg(
        F.count_if("rescored").alias("rescored"), F.count_if(changed).alias("changed"),
        ratio(F.count_if(changed), F.count_if("rescored")).alias("share"),
        F.count_if(changed & (F.col("tier_after") < F.col("tier_before"))).alias("more_support"))


# Independent checks. The distance is read at every value that either side holds.
SCORE_DRIFT_SQL = r"""
WITH sh AS (
  SELECT DISTINCT student_id, upper(regexp_replace(start_term, '\s', '', 'g')) AS start_term,
         upper(rtrim(home_college)) AS home_college, score_1, lower(rtrim(model_version)) AS mv, scored_at
  FROM score_history WHERE NOT isnan(score_1)),
r AS (SELECT *, scored_at::DATE > min(scored_at::DATE) OVER (PARTITION BY start_term) AS late FROM sh),
gaps AS (
  SELECT a.start_term, a.home_college, a.score_1,
         count(*) FILTER (NOT b.late AND b.score_1 <= a.score_1) / nullif(count(*) FILTER (NOT b.late), 0)
         - count(*) FILTER (b.late AND b.score_1 <= a.score_1) / nullif(count(*) FILTER (b.late), 0) AS gap
  FROM (SELECT DISTINCT start_term, home_college, score_1 FROM r) a
  JOIN r b ON a.start_term = b.start_term AND a.home_college IS NOT DISTINCT FROM b.home_college
  GROUP BY ALL),
ks AS (SELECT start_term, home_college, max(abs(gap)) AS ks FROM gaps GROUP BY ALL)
SELECT r.start_term, r.home_college, count(*) FILTER (NOT late) AS n_main, count(*) FILTER (late) AS n_late,
       avg(r.score_1) FILTER (NOT late) AS mean_main, avg(r.score_1) FILTER (late) AS mean_late, any_value(ks) AS ks
FROM r JOIN ks ON r.start_term = ks.start_term AND r.home_college IS NOT DISTINCT FROM ks.home_college
GROUP BY ALL
"""

TIER_STABILITY_SQL = r"""
WITH sh AS (
  SELECT DISTINCT student_id, upper(regexp_replace(start_term, '\s', '', 'g')) AS start_term,
         upper(rtrim(home_college)) AS home_college, gateway_bridge, score_1,
         lower(rtrim(model_version)) AS mv, scored_at
  FROM score_history WHERE NOT isnan(score_1)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, start_term ORDER BY scored_at, mv) AS from_first,
         row_number() OVER (PARTITION BY student_id, start_term ORDER BY scored_at DESC, mv DESC) AS from_last
  FROM sh),
lists AS (SELECT 'before' AS side, * FROM numbered WHERE from_first = 1
          UNION ALL SELECT 'after', * FROM numbered WHERE from_last = 1),
ranks AS (
  SELECT *, (rank() OVER (PARTITION BY side, start_term, home_college ORDER BY score_1)
             + (count(*) OVER (PARTITION BY side, start_term, home_college, score_1) - 1) / 2.0)
            / count(*) OVER (PARTITION BY side, start_term, home_college) AS pct
  FROM lists),
cuts(home_college, first_cut, second_cut) AS (VALUES ('DA', 0.22, 0.55), ('HW', 0.16, 0.54), ('KK', 0.16, 0.54),
  ('MX', 0.05, 0.29), ('OH', 0.16, 0.54), ('TR', 0.14, 0.87), ('WR', 0.09, 0.32)),
tiered AS (
  SELECT side, student_id, start_term,
         CASE WHEN gateway_bridge = 1 OR pct < first_cut THEN 1 WHEN pct < second_cut THEN 2 ELSE 3 END AS tier
  FROM ranks LEFT JOIN cuts USING (home_college)),
again AS (SELECT student_id, start_term, count(DISTINCT mv) > 1 AS rescored FROM sh GROUP BY ALL)
SELECT start_term, count(*) FILTER (rescored) AS rescored,
       count(*) FILTER (rescored AND a.tier <> b.tier) AS changed,
       count(*) FILTER (rescored AND a.tier <> b.tier) / nullif(count(*) FILTER (rescored), 0) AS share,
       count(*) FILTER (rescored AND a.tier < b.tier) AS more_support
FROM (FROM tiered WHERE side = 'before') b JOIN (FROM tiered WHERE side = 'after') a USING (student_id, start_term)
JOIN again USING (student_id, start_term)
GROUP BY start_term
"""
