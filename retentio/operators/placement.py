"""Placement and admission tests: best scores as of a term, and test waivers.

Tests are reduced before they meet the student-terms: identical rows collapse,
then one row per student and term taken holds the best score of each tracked
test and the number of qualifying tests. The as-of join then pairs each
student-term only with that student's distinct test terms (bounded by the
calendar), never with raw test rows. Both sides are shuffled: judged by its
compressed size, the list of student-terms would be sent whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import norm

# Tracked tests and the feature column each one fills.
PIVOTED_TESTS = {
    "ALEKS PPL - Math": "aleks",
    "SAT - New - Evidence Based Read & Writing": "sat_english",
    "SAT - New - Math Section Score SAT": "sat_math",
    "ACT - Composite": "act_composite",
    "CCCRTW - Writing": "cccrtw",
}
# Tests that qualify whatever their score; SAT sections qualify from a score of 100.
ALWAYS_QUALIFYING = ["CCCRTW - Writing", "ACT - Composite", "ALEKS PPL - Math"]
SAT_CATEGORY = "sat"
SAT_MIN_SCORE = 100
WAIVER_CATEGORY = "placement test waiver"

SCORE_COLUMNS = list(PIVOTED_TESTS.values())


def canonical_tests(tests: DataFrame) -> DataFrame:
    """Distinct test rows with names and categories in comparison form."""
    return (tests.select("student_id", norm("test").alias("test"),
                         norm("test_category").alias("test_category"), "high_score",
                         "term_taken_order")
            .dropDuplicates())


def qualifying_tests(tests_c: DataFrame) -> DataFrame:
    """The named tests, or SAT sections scored at least 100."""
    named = F.col("test").isin([t.lower() for t in ALWAYS_QUALIFYING])
    sat = (F.col("test_category") == SAT_CATEGORY) & (F.col("high_score") >= SAT_MIN_SCORE)
    return tests_c.filter(F.coalesce(named | sat, F.lit(False)))


def tests_by_term_taken(tests: DataFrame) -> DataFrame:
    """Per student and term taken: best score per tracked test, qualifying count."""
    q = qualifying_tests(canonical_tests(tests))
    aggs = [F.max(F.when(F.col("test") == name.lower(), F.col("high_score"))).alias(col)
            for name, col in PIVOTED_TESTS.items()]
    return (q.groupBy("student_id", "term_taken_order")
            .agg(*aggs, F.count(F.lit(1)).alias("n_tests")))


def best_scores_as_of(tests: DataFrame, keys: DataFrame) -> DataFrame:
    """Best tracked scores and qualifying-test count as of each student-term.

    ``keys`` holds distinct (student_id, term_order). As-of tests are the
    qualifying tests with term_taken_order <= term_order. count_tests is 0
    without as-of tests, otherwise their number plus the student's qualifying
    tests with no term (which never join but still count).
    """
    per_term = tests_by_term_taken(tests)
    dated = per_term.filter(F.col("term_taken_order").isNotNull())
    undated = (per_term.filter(F.col("term_taken_order").isNull())
               .select("student_id", F.col("n_tests").alias("_undated")))
    k = keys.alias("k")
    t = dated.hint("merge").alias("t")
    asof = (k.join(t, (F.col("k.student_id") == F.col("t.student_id"))
                   & (F.col("t.term_taken_order") <= F.col("k.term_order")), "inner")
            .groupBy(F.col("k.student_id").alias("student_id"),
                     F.col("k.term_order").alias("term_order"))
            .agg(*[F.max(f"t.{c}").alias(c) for c in SCORE_COLUMNS],
                 F.sum("t.n_tests").alias("_asof")))
    out = (keys.join(asof.hint("merge"), ["student_id", "term_order"], "left")
           .join(undated.hint("merge"), "student_id", "left"))
    has = F.coalesce(F.col("_asof"), F.lit(0)) > 0
    return out.select(
        "student_id", "term_order", *SCORE_COLUMNS,
        F.when(has, F.col("_asof") + F.coalesce(F.col("_undated"), F.lit(0)))
         .otherwise(0).cast("int").alias("count_tests"),
        has.cast("int").alias("ptest_exists"))


def first_waiver(tests: DataFrame) -> DataFrame:
    """Earliest term of each student's placement test waiver (dated waivers only)."""
    return (tests.filter((norm("test_category") == WAIVER_CATEGORY)
                         & F.col("term_taken_order").isNotNull())
            .groupBy("student_id").agg(F.min("term_taken_order").alias("_waiver_from")))


def test_waiver_flag(tests: DataFrame, keys: DataFrame) -> DataFrame:
    """1 for student-terms at or after the student's first waiver term."""
    return (keys.join(first_waiver(tests), "student_id", "left")
            .select("student_id", "term_order",
                    F.coalesce((F.col("term_order") >= F.col("_waiver_from")).cast("int"),
                               F.lit(0)).alias("test_waiver")))
