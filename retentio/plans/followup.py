"""Jobs that follow students after they were scored or after they entered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.functions.terms import next_main_term
from retentio.operators import persistence, reregistration
from retentio.plans.evaluation import DEFAULT_TERM, TIER_SCORES_SQL, scored_tiers
from retentio.sources.warehouse import load_sources


def reregistration_progress(spark: SparkSession, location: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Share of a term's scored students who hold a registration for the next main term, week by week.

    One row for each home college, support tier and week.
    """
    students = scored_tiers(spark, location, term).select("student_id", "home_college", "tier")
    return reregistration.weekly_progress(students, load_sources(spark, location).registrations,
                                          next_main_term(term), ["home_college", "tier"])


def cohort_persistence(spark: SparkSession, location: str) -> DataFrame:
    """Each entering cohort in every main term since: how many are enrolled, have graduated or are gone."""
    sources = load_sources(spark, location)
    return persistence.follow_cohorts(sources.student_terms, sources.degrees)


# Independent check: every student of a cohort is looked up in every later term.
COHORT_PERSISTENCE_SQL = """
WITH enrolled AS (
  SELECT DISTINCT student_id, term_order FROM student_terms
  WHERE lower(rtrim(enrolled)) = 'yes' AND lower(rtrim(instructional_area)) = 'semester credit'
    AND term_order % 100 IN (2, 3)),
cohorts AS (SELECT student_id, min(term_order) AS cohort_order FROM enrolled GROUP BY 1),
terms AS (SELECT year * 100 + slot AS term_order FROM range(1900, 2200) y(year), (VALUES (2), (3)) s(slot)
          WHERE year * 100 + slot <= (SELECT max(term_order) FROM student_terms WHERE term_order % 100 IN (2, 3))),
cells AS (
  SELECT c.*, t.term_order,
         EXISTS (FROM enrolled e WHERE e.student_id = c.student_id AND e.term_order = t.term_order) AS here,
         EXISTS (FROM degrees d WHERE d.student_id = c.student_id AND d.term_order <= t.term_order) AS done
  FROM cohorts c JOIN terms t ON t.term_order >= c.cohort_order)
SELECT cohort_order, dense_rank() OVER (PARTITION BY cohort_order ORDER BY term_order) - 1 AS terms_later,
       count(*) AS students, count(*) FILTER (here) AS enrolled, count(*) FILTER (done AND NOT here) AS graduated,
       count(*) FILTER (NOT done AND NOT here) AS gone, count(*) FILTER (here) / count(*) AS rate
FROM cells GROUP BY cohort_order, term_order
"""

# Independent check: at each week's end, every section's latest event is looked up anew.
REREGISTRATION_PROGRESS_SQL = rf"""
WITH students AS ({TIER_SCORES_SQL}),
events AS (
  SELECT DISTINCT colleague_id AS student_id, class_section, event_id, status_date, lower(rtrim(status)) AS status
  FROM registrations
  WHERE upper(regexp_replace(term, '\s', '', 'g')) = '2024FA' AND lower(rtrim(academic_level)) = 'cred'
    AND status IS NOT NULL AND status_date IS NOT NULL AND colleague_id IN (SELECT student_id FROM students)),
weeks AS (
  SELECT CAST(unnest(generate_series(date_trunc('week', min(status_date)), date_trunc('week', max(status_date)),
                                     INTERVAL 7 DAY)) AS DATE) AS week FROM events),
standing AS (
  SELECT w.week, e.student_id, e.class_section, arg_max(e.status, (e.status_date, e.event_id)) AS status
  FROM weeks w JOIN events e ON e.status_date < w.week + INTERVAL 7 DAY GROUP BY ALL),
held AS (SELECT DISTINCT week, student_id, 1 AS held FROM standing WHERE status = 'e')
SELECT s.home_college, s.tier, w.week, count(*) AS students, count(h.held) AS registered,
       count(h.held) / count(*) AS share
FROM students s CROSS JOIN weeks w LEFT JOIN held h ON h.week = w.week AND h.student_id = s.student_id
GROUP BY ALL
"""
