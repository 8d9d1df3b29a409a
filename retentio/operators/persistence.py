"""What became of each entering cohort, term by term.

A student's history is the set of main terms enrolled and the first award. There
are far fewer different histories than students, so equal ones are counted
first, and only these counts are laid out over all later terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.terms import main_term_number, main_term_order, term_slot
from retentio.operators.cohort import enrolled_credit, canonical_student_terms


def histories(student_terms: DataFrame, degrees: DataFrame) -> DataFrame:
    """Equal student histories: ``terms`` (numbers, ascending), ``award`` (or NULL) and how many ``students``.

    Terms are numbered in falls and springs; only students ever enrolled for
    credit in one have a history. An award in a summer counts from the fall on.
    """
    rows = canonical_student_terms(student_terms)
    enrolled = rows.filter(enrolled_credit(rows) & term_slot("term_order").isin(2, 3))
    terms = enrolled.groupBy("student_id").agg(
        F.array_sort(F.collect_set(main_term_number("term_order"))).alias("terms"))
    awards = degrees.groupBy("student_id").agg(main_term_number(F.min("term_order")).alias("award"))
    return (terms.join(awards, "student_id", "left").groupBy("terms", "award")
            .agg(F.count(F.lit(1)).alias("students")))


def follow_cohorts(student_terms: DataFrame, degrees: DataFrame) -> DataFrame:
    """Students of each cohort enrolled, graduated or gone in every main term since its first.

    A cohort is the students first enrolled for credit in the fall or spring
    cohort_order. It is followed up to the latest main term in ``student_terms``.
    ``graduated`` are those no longer enrolled who have an award by then; the
    ``gone`` may still return.
    """
    main = student_terms.filter(term_slot("term_order").isin(2, 3))
    latest = main.agg(main_term_number(F.max("term_order"))).scalar()
    cells = (histories(student_terms, degrees).withColumn("first", F.col("terms")[0])
             .withColumn("term", F.explode(F.sequence("first", latest))))
    here = F.array_contains("terms", F.col("term"))
    done = ~here & F.coalesce(F.col("award") <= F.col("term"), F.lit(False))

    def students(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("students")).otherwise(0))

    counts = cells.groupBy("first", "term").agg(
        F.sum("students").alias("size"), students(here).alias("enrolled"), students(done).alias("graduated"))
    return counts.select(
        main_term_order("first").alias("cohort_order"), (F.col("term") - F.col("first")).alias("terms_later"),
        F.col("size").alias("students"), "enrolled", "graduated",
        (F.col("size") - F.col("enrolled") - F.col("graduated")).alias("gone"),
        (F.col("enrolled") / F.col("size")).alias("rate"))
