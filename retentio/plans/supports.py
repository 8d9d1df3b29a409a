"""Jobs for those who plan supports: whom to design them for, and whether they help."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.terms import season_of_code
from retentio.operators import discontinuity, groups, tiers
from retentio.operators.modeling import TARGET, spring_roles
from retentio.operators.scores import with_outcomes
from retentio.plans.evaluation import ACTUALS_CTE, scored_tiers
from retentio.plans.publishing import training_rows
from retentio.sources.warehouse import load_sources


def first_cuts(spark: SparkSession) -> DataFrame:
    """season, home_college and first cut wherever a college is cut on its percentiles."""
    rows = [(season, college, cut) for season, kind in (("SP", "spring"), ("FA", "fall"))
            for college, basis, cut, _ in tiers.policy_rows(kind) if basis == "percentile"]
    return spark.createDataFrame(rows, "season string, home_college string, first_cut double")


def support_effect(spark: SparkSession, location: str, bandwidth: float = 0.05) -> DataFrame:
    """Whether Tier 1 support brings students back: those just below their college's first cut against those just above.

    Students of the gateway and bridge programmes are supported whatever their
    score, so they are left out.
    """
    scored = with_outcomes(scored_tiers(spark, location, term=None), load_sources(spark, location).student_terms)
    rows = (scored.filter(~F.col("gateway_bridge").eqNullSafe(1)).withColumn("season", season_of_code("start_term"))
            .join(F.broadcast(first_cuts(spark)), ["season", "home_college"])
            .withColumn("distance", F.round(F.col("hc_percentile") - F.col("first_cut"), 9)))
    return discontinuity.effect_at_cut(rows, ["start_term"], bandwidth)


def risk_groups(spark: SparkSession, location: str, min_percent: float = 1.0) -> DataFrame:
    """Combinations of student attributes whose return rate is lower than without any one of them."""
    rows = training_rows(spark, location)
    found = groups.low_rate_groups(rows, spring_roles(rows.columns).categorical, TARGET, min_percent)
    return found.withColumnRenamed("hits", "retained")


SUPPORT_EFFECT_SQL = "WITH " + ACTUALS_CTE + """,
ranks AS (
  SELECT start_term, student_id,
         (rank() OVER w + (count(*) OVER (PARTITION BY start_term, home_college, score_1) - 1) / 2.0)
         / count(*) OVER (PARTITION BY start_term, home_college) AS percentile
  FROM latest WHERE home_college IS NOT NULL AND score_1 IS NOT NULL AND NOT isnan(score_1)
  WINDOW w AS (PARTITION BY start_term, home_college ORDER BY score_1)),
cuts(home_college, cut) AS (VALUES ('DA', 0.22), ('HW', 0.16), ('KK', 0.16), ('MX', 0.05), ('OH', 0.16), ('TR', 0.14),
  ('WR', 0.09)),
near AS (
  SELECT start_term, retained::DOUBLE AS y, round(percentile - cut, 9)::DOUBLE AS x
  FROM a JOIN cuts USING (home_college) LEFT JOIN ranks USING (start_term, student_id)
  WHERE gateway_bridge IS DISTINCT FROM 1 AND NOT (home_college = 'OH' AND start_term LIKE '%FA')),
sides AS (
  SELECT start_term, x < 0 AS below, count(*) AS n, avg(y) AS rate,
         CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS height,
         CASE WHEN min(x) < max(x) AND count(*) > 2
              THEN (regr_syy(y, x) - regr_sxy(y, x) ** 2 / regr_sxx(y, x)) / (count(*) - 2)
                   * (1 / count(*) + avg(x) ** 2 / regr_sxx(y, x)) END AS error
  FROM near WHERE abs(x) <= 0.05 GROUP BY ALL)
SELECT start_term, coalesce(any_value(b.n), 0) AS n_below, coalesce(any_value(o.n), 0) AS n_above,
       any_value(b.rate) AS rate_below, any_value(o.rate) AS rate_above,
       round(any_value(b.height) - any_value(o.height), 6) AS effect,
       round(sqrt(any_value(b.error) + any_value(o.error)), 6) AS std_error
FROM (SELECT DISTINCT start_term FROM near) t
LEFT JOIN (FROM sides WHERE below) b USING (start_term) LEFT JOIN (FROM sides WHERE NOT below) o USING (start_term)
GROUP BY start_term
"""
