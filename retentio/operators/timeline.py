"""Per-student calendars: next-term label, prior GPA and early-college history.

All three read a student's other terms. Instead of self-joins, the student's
term rows are shuffled once by student and each answer is a window over that
student's rows: a set of enrolled term orders for the label, a backward frame
for the previous GPA, and a whole-partition maximum for early college.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.terms import NEXT_MAIN_TERM_OFFSET, next_main_term_order, term_slot
from retentio.operators.cohort import (
    KEY, canonical_student_terms, enrolled_credit,
)


def term_timeline(st: DataFrame, offsets: dict[int, int] | None = None) -> DataFrame:
    """One row per student-term with at least one enrolled semester-credit row.

    Columns: student_id, term_order, gpa_current (largest non-NULL GPA of the
    term's enrolled rows), gpa_at_start (gpa_current of the latest earlier
    enrolled term, however long ago; NULL for the first), retained (1 when the
    student is enrolled at the next main term, by ``offsets`` per slot; NULL for
    summers) and ever_early_college (enrolled as early college in any term).
    All come from one shuffle of the student's term rows.
    """
    st_c = canonical_student_terms(st)
    enrolled = F.coalesce(enrolled_credit(st_c), F.lit(False))
    early = F.coalesce((F.col("enrolled") == "yes") & (F.col("early_college") == "yes"), F.lit(False))
    per_term = (st_c.groupBy(*KEY)
                .agg(F.max(F.when(enrolled, F.col("gpa_cumulative"))).alias("gpa_current"),
                     F.max(enrolled.cast("int")).alias("_enrolled"),
                     F.max(early.cast("int")).alias("_early")))
    by_student = Window.partitionBy("student_id")
    earlier = by_student.orderBy("term_order").rowsBetween(Window.unboundedPreceding, -1)
    nxt = next_main_term_order("term_order", offsets or NEXT_MAIN_TERM_OFFSET)
    is_enrolled = F.col("_enrolled") == 1
    # The previous enrolled term's GPA: the struct with the largest term order wins.
    prev = F.max(F.when(is_enrolled, F.struct("term_order", "gpa_current"))).over(earlier)
    orders = F.collect_set(F.when(is_enrolled, F.col("term_order"))).over(by_student)
    return (per_term
            .withColumn("_orders", orders)
            .withColumn("gpa_at_start", prev.getField("gpa_current"))
            .withColumn("retained", F.when(nxt.isNotNull(),
                                           F.array_contains("_orders", nxt).cast("int")))
            .withColumn("ever_early_college", F.max("_early").over(by_student))
            .filter(is_enrolled)
            .drop("_orders", "_enrolled", "_early"))


def retention_label(st: DataFrame, offsets: dict[int, int] | None = None) -> DataFrame:
    """Fall and spring student-terms labelled 1 when enrolled at the next main term.

    A return after a gap does not count; the next term needs no other filter.
    """
    tl = term_timeline(st, offsets)
    return (tl.filter(term_slot("term_order").isin(list((offsets or NEXT_MAIN_TERM_OFFSET))))
            .select("student_id", "term_order", F.col("retained").cast("int")))


def prior_term_gpa(st: DataFrame) -> DataFrame:
    """Cumulative GPA at the start of each enrolled term (summers included)."""
    return term_timeline(st).select("student_id", "term_order", "gpa_at_start")


def ever_early_college(st: DataFrame) -> DataFrame:
    """1 for students ever enrolled as early-college students, in any term."""
    st_c = canonical_student_terms(st)
    flag = ((F.col("enrolled") == "yes") & (F.col("early_college") == "yes"))
    return (st_c.groupBy("student_id")
            .agg(F.max(F.coalesce(flag, F.lit(False)).cast("int")).alias("ever_early_college")))
