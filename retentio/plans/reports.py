"""Cohort-side jobs over a location of source tables.

Each function takes (spark, location, ...) with the defaults of the spring
model and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.terms import next_main_term_order
from retentio.functions.text import code
from retentio.operators import aid, attributes, cohort, indicators, placement, registration, timeline
from retentio.operators.scores import known_term_orders
from retentio.plans.features import write_rejected
from retentio.session import work_dir
from retentio.sources.warehouse import load_sources, source_summary

DEFAULT_TERM = "2024SP"


def load_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows, distinct rows and declared columns of every source relation."""
    return source_summary(load_sources(spark, location))


def term_headcounts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct students enrolled for semester credit per term and home college."""
    return cohort.term_headcounts(load_sources(spark, location).student_terms)


def approx_term_headcounts(spark: SparkSession, location: str) -> DataFrame:
    """HyperLogLog estimate of term_headcounts, for very large extracts."""
    return cohort.approx_term_headcounts(load_sources(spark, location).student_terms)


def source_key_violations(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Student-terms that the warehouse delivers as two or more conflicting rows.

    The rows themselves are written under ``target``, where ``feature_table`` of
    the feature jobs puts them too.
    """
    target = target or work_dir(spark, "feature-table")
    return cohort.source_key_violations(write_rejected(load_sources(spark, location), target))


def eligible_cohort(spark: SparkSession, location: str,
                    terms: tuple[str, ...] = ("2024SP", "2023SP", "2022SP", "2021SP"),
                    exclude_plans: bool = True) -> DataFrame:
    """The model's cohort for a list of terms."""
    src = load_sources(spark, location)
    return cohort.eligible_cohort(src.student_terms, src.degrees, terms, exclude_plans)


def retention_label(spark: SparkSession, location: str) -> DataFrame:
    """Next-main-term enrolment label of every enrolled fall and spring student-term."""
    return timeline.retention_label(load_sources(spark, location).student_terms)


def prior_term_gpa(spark: SparkSession, location: str) -> DataFrame:
    """GPA carried in from the previous enrolled term."""
    return timeline.prior_term_gpa(load_sources(spark, location).student_terms)


def ever_early_college(spark: SparkSession, location: str) -> DataFrame:
    """Students ever enrolled as early-college students."""
    return timeline.ever_early_college(load_sources(spark, location).student_terms)


def first_registration(spark: SparkSession, location: str) -> DataFrame:
    """Days from section start to the first credit enrolment, per student and term."""
    src = load_sources(spark, location)
    return registration.first_registration(src.registrations, src.class_sections)


def _student_term_keys(src) -> DataFrame:
    return src.student_terms.select("student_id", "term_order").distinct()


def best_scores_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Best test scores and qualifying-test count as of every student-term."""
    src = load_sources(spark, location)
    return placement.best_scores_as_of(src.tests, _student_term_keys(src))


def test_waiver_flag(spark: SparkSession, location: str) -> DataFrame:
    """Student-terms at or after the first placement test waiver."""
    src = load_sources(spark, location)
    return placement.test_waiver_flag(src.tests, _student_term_keys(src))


def pell_eligibility(spark: SparkSession, location: str) -> DataFrame:
    """Pell candidacy for each fall and spring student-term's aid year."""
    src = load_sources(spark, location)
    keys = src.student_terms.select("student_id", code("term").alias("term")).distinct()
    return aid.pell_eligibility(keys, src.financial_aid)


def gateway_bridge_flag(spark: SparkSession, location: str,
                        indicator_term: str = DEFAULT_TERM) -> DataFrame:
    """Bridge/gateway flag of TR students from one indicator term."""
    src = load_sources(spark, location)
    st_c = cohort.canonical_student_terms(src.student_terms)
    return indicators.gateway_bridge_flag(st_c, src.service_indicators, indicator_term)


def student_attribute_flags(spark: SparkSession, location: str) -> DataFrame:
    """Fixed 0/1 attribute indicators of clean student-terms."""
    src = load_sources(spark, location)
    return attributes.student_attribute_flags(cohort.clean_student_terms(src.student_terms))


def labelled_cohort(src, terms=None) -> DataFrame:
    """Cohort over ``terms`` (all falls and springs by default) with the label.

    Only terms whose next main term occurs in student_terms are kept; that set
    of term orders is bounded by the calendar and is broadcast.
    """
    rows = cohort.eligible_rows(cohort.clean_student_terms(src.student_terms), src.degrees, terms)
    labels = timeline.retention_label(src.student_terms)
    present = F.broadcast(known_term_orders(src.student_terms)
                          .withColumnRenamed("term_order", "_next"))
    return (rows.select("student_id", F.col("term").alias("start_term"), "term_order",
                        "home_college")
            .withColumn("_next", next_main_term_order("term_order"))
            .join(present, "_next", "left_semi")
            .join(labels, ["student_id", "term_order"], "left")
            .withColumn("retained", F.coalesce("retained", F.lit(0)))
            .drop("_next"))


def _rates(df: DataFrame, by: list[str]) -> DataFrame:
    return (df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                F.sum("retained").cast("bigint").alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("n")))


def retention_rates(spark: SparkSession, location: str) -> DataFrame:
    """Next-term retention of the cohort per start term and home college."""
    return _rates(labelled_cohort(load_sources(spark, location)), ["start_term", "home_college"])


def retention_by_registration_timing(spark: SparkSession, location: str) -> DataFrame:
    """Retention by week of first registration relative to class start."""
    src = load_sources(spark, location)
    regs = (registration.first_registration(src.registrations, src.class_sections)
            .withColumnRenamed("term", "start_term"))
    rows = (labelled_cohort(src).join(regs, ["student_id", "start_term"], "left")
            .withColumn("reg_week", F.floor(F.col("first_reg") / F.lit(7)).cast("int")))
    return _rates(rows, ["start_term", "reg_week"])


# ---------------------------------------------------------------------------
# Independent DuckDB statements for these jobs, over views named after the
# source relations. Text is compared as the warehouse does (case and trailing
# spaces ignored); each statement is written directly from the job's purpose.

CANONICAL_STUDENT_TERMS_SQL = r"""
  SELECT student_id, upper(regexp_replace(term, '\s', '', 'g')) AS term, term_order,
         lower(rtrim(enrolled)) AS enrolled, lower(rtrim(instructional_area)) AS instructional_area,
         lower(rtrim(early_college)) AS early_college,
         CASE WHEN isnan(gpa_cumulative) THEN NULL ELSE gpa_cumulative END AS gpa_cumulative,
         lower(rtrim(retention_status)) AS retention_status,
         upper(regexp_replace(starting_cohort_term, '\s', '', 'g')) AS starting_cohort_term,
         upper(rtrim(home_college)) AS home_college, lower(rtrim(gender)) AS gender, age_at_census,
         lower(rtrim(ethnicity)) AS ethnicity, lower(rtrim(star_eligibility)) AS star_eligibility,
         lower(rtrim(declared_degree)) AS declared_degree, lower(rtrim(full_or_part_time)) AS full_or_part_time,
         lower(rtrim(athletic_indicator)) AS athletic_indicator, lower(rtrim(academic_plan)) AS academic_plan
  FROM student_terms
"""

ENROLLED_CREDIT_SQL = ("lower(rtrim(enrolled)) = 'yes' "
                       "AND lower(rtrim(instructional_area)) = 'semester credit'")

TERM_HEADCOUNTS_SQL = f"""
SELECT upper(regexp_replace(term, '\\s', '', 'g')) AS term, upper(rtrim(home_college)) AS home_college,
       count(DISTINCT student_id) AS students
FROM student_terms WHERE {ENROLLED_CREDIT_SQL}
GROUP BY 1, 2
"""

RETENTION_LABEL_SQL = f"""
WITH e AS (SELECT DISTINCT student_id, term_order FROM student_terms WHERE {ENROLLED_CREDIT_SQL})
SELECT e.student_id, e.term_order, CASE WHEN n.student_id IS NULL THEN 0 ELSE 1 END AS retained
FROM e LEFT JOIN e n ON n.student_id = e.student_id
     AND n.term_order = e.term_order + CASE WHEN e.term_order % 100 = 2 THEN 1 ELSE 99 END
WHERE e.term_order % 100 IN (2, 3)
"""

PRIOR_TERM_GPA_SQL = f"""
WITH g AS (SELECT student_id, term_order,
                  max(CASE WHEN isnan(gpa_cumulative) THEN NULL ELSE gpa_cumulative END) AS g
           FROM student_terms WHERE {ENROLLED_CREDIT_SQL} GROUP BY 1, 2)
SELECT student_id, term_order, lag(g) OVER (PARTITION BY student_id ORDER BY term_order) AS gpa_at_start
FROM g
"""

FIRST_REGISTRATION_SQL = r"""
SELECT r.colleague_id AS student_id, upper(regexp_replace(r.term, '\s', '', 'g')) AS term,
       CAST(min(date_diff('day', s.start_date, CAST(r.status_date AS DATE))) AS INTEGER) AS first_reg
FROM registrations r LEFT JOIN class_sections s ON r.class_section = s.class_section
WHERE lower(rtrim(r.status)) = 'e' AND lower(rtrim(r.academic_level)) = 'cred'
GROUP BY 1, 2
"""

EVER_EARLY_COLLEGE_SQL = """
SELECT student_id,
       max(CASE WHEN lower(rtrim(enrolled)) = 'yes' AND lower(rtrim(early_college)) = 'yes'
                THEN 1 ELSE 0 END) AS ever_early_college
FROM student_terms GROUP BY 1
"""

TEST_WAIVER_FLAG_SQL = """
WITH k AS (SELECT DISTINCT student_id, term_order FROM student_terms),
w AS (SELECT student_id, min(term_taken_order) AS w FROM tests
      WHERE lower(rtrim(test_category)) = 'placement test waiver' GROUP BY 1)
SELECT k.student_id, k.term_order, CASE WHEN k.term_order >= w.w THEN 1 ELSE 0 END AS test_waiver
FROM k LEFT JOIN w USING (student_id)
"""

PELL_ELIGIBILITY_SQL = r"""
WITH k AS (SELECT DISTINCT student_id, upper(regexp_replace(term, '\s', '', 'g')) AS term FROM student_terms),
k2 AS (SELECT student_id, term,
              TRY_CAST(left(term, 4) AS INTEGER) + CASE WHEN substr(term, 5, 2) = 'FA' THEN 1 ELSE 0 END AS aid_year
       FROM k WHERE substr(term, 5, 2) IN ('SP', 'FA')),
p AS (SELECT DISTINCT student_id, aid_year FROM financial_aid
      WHERE lower(rtrim(federal_id)) = 'pell' AND lower(rtrim(pell_candidacy)) = 'yes')
SELECT k2.student_id, k2.term, k2.aid_year,
       CASE WHEN p.student_id IS NULL THEN 0 ELSE 1 END AS pell_eligible
FROM k2 LEFT JOIN p ON p.student_id = k2.student_id AND p.aid_year = k2.aid_year
"""

BEST_SCORES_AS_OF_SQL = """
WITH k AS (SELECT DISTINCT student_id, term_order FROM student_terms),
tq AS (SELECT DISTINCT student_id, lower(rtrim(test)) AS test, lower(rtrim(test_category)) AS cat,
              high_score, term_taken_order FROM tests),
q AS (SELECT * FROM tq WHERE test IN ('cccrtw - writing', 'act - composite', 'aleks ppl - math')
                          OR (cat = 'sat' AND high_score >= 100)),
undated AS (SELECT student_id, count(*) AS n FROM q WHERE term_taken_order IS NULL GROUP BY 1),
a AS (
  SELECT k.student_id, k.term_order,
         max(CASE WHEN q.test = 'aleks ppl - math' THEN q.high_score END) AS aleks,
         max(CASE WHEN q.test = 'sat - new - evidence based read & writing' THEN q.high_score END) AS sat_english,
         max(CASE WHEN q.test = 'sat - new - math section score sat' THEN q.high_score END) AS sat_math,
         max(CASE WHEN q.test = 'act - composite' THEN q.high_score END) AS act_composite,
         max(CASE WHEN q.test = 'cccrtw - writing' THEN q.high_score END) AS cccrtw,
         count(*) AS n
  FROM k JOIN q ON q.student_id = k.student_id AND q.term_taken_order <= k.term_order
  GROUP BY 1, 2)
SELECT k.student_id, k.term_order, a.aleks, a.sat_english, a.sat_math, a.act_composite, a.cccrtw,
       CAST(CASE WHEN a.n > 0 THEN a.n + coalesce(u.n, 0) ELSE 0 END AS INTEGER) AS count_tests,
       CASE WHEN a.n > 0 THEN 1 ELSE 0 END AS ptest_exists
FROM k LEFT JOIN a USING (student_id, term_order) LEFT JOIN undated u USING (student_id)
"""

SOURCE_KEY_VIOLATIONS_SQL = f"""
WITH st AS ({CANONICAL_STUDENT_TERMS_SQL}),
v AS (SELECT *, count(*) AS copies FROM st GROUP BY ALL)
SELECT student_id, term_order, sum(copies) AS n_rows, count(*) AS n_versions
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

ELIGIBLE_COHORT_SQL = f"""
WITH st AS ({CANONICAL_STUDENT_TERMS_SQL}),
versions AS (SELECT DISTINCT * FROM st),
single AS (SELECT student_id, term_order FROM versions GROUP BY 1, 2 HAVING count(*) = 1),
clean AS (SELECT v.* FROM versions v JOIN single USING (student_id, term_order))
SELECT c.student_id, c.term AS start_term, c.term_order, c.home_college FROM clean c
WHERE c.term IN ('2024SP', '2023SP', '2022SP', '2021SP')
  AND enrolled = 'yes' AND instructional_area = 'semester credit' AND early_college = 'no'
  AND declared_degree <> 'na'
  AND academic_plan NOT IN ('communications technology-aas', 'electric construction tech-aas')
  AND NOT EXISTS (SELECT 1 FROM degrees d WHERE d.student_id = c.student_id AND d.term_order = c.term_order)
"""

RETENTION_RATES_SQL = f"""
WITH st AS ({CANONICAL_STUDENT_TERMS_SQL}),
versions AS (SELECT DISTINCT * FROM st),
single AS (SELECT student_id, term_order FROM versions GROUP BY 1, 2 HAVING count(*) = 1),
clean AS (SELECT v.* FROM versions v JOIN single USING (student_id, term_order)),
cohort AS (
  SELECT c.*, c.term_order + CASE WHEN c.term_order % 100 = 2 THEN 1 ELSE 99 END AS nxt FROM clean c
  WHERE c.term_order % 100 IN (2, 3)
    AND enrolled = 'yes' AND instructional_area = 'semester credit' AND early_college = 'no'
    AND declared_degree <> 'na'
    AND academic_plan NOT IN ('communications technology-aas', 'electric construction tech-aas')
    AND NOT EXISTS (SELECT 1 FROM degrees d WHERE d.student_id = c.student_id AND d.term_order = c.term_order)),
e AS (SELECT DISTINCT student_id, term_order FROM st
      WHERE enrolled = 'yes' AND instructional_area = 'semester credit'),
labelled AS (
  SELECT c.term AS start_term, c.home_college, CASE WHEN e.student_id IS NULL THEN 0 ELSE 1 END AS retained
  FROM cohort c LEFT JOIN e ON e.student_id = c.student_id AND e.term_order = c.nxt
  WHERE c.nxt IN (SELECT DISTINCT term_order FROM student_terms))
SELECT start_term, home_college, count(*) AS n, sum(retained) AS retained, sum(retained) / count(*) AS rate
FROM labelled GROUP BY 1, 2
"""

LOAD_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t})) AS columns"
    for t in ["student_terms", "degrees", "registrations", "class_sections", "tests",
              "financial_aid", "service_indicators", "score_history"])
