"""The log of stored scores: latest score per student, and actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.terms import next_main_term_order, term_order_of_code
from retentio.functions.text import code, code_literal, norm, upper_code
from retentio.operators.cohort import canonical_student_terms, enrolled_credit

SCORE_FIELDS = ["home_college", "gateway_bridge", "score_1", "predicted_label", "model_version",
                "scored_at"]


def latest_scores(score_history: DataFrame, term: str | None = None) -> DataFrame:
    """One row per student and start term: the latest scored_at wins.

    Ties go to the larger model_version, then the larger score_1. The pick is a
    ``max`` over a struct led by the ordering fields, so it is a partial
    aggregate: repeated rows of one student collapse before the shuffle.
    """
    sh = score_history
    if term is not None:
        sh = sh.filter(code("start_term") == code_literal(term))
    best = F.max(F.struct(F.col("scored_at").alias("_at"), norm("model_version").alias("_mv"),
                          F.col("score_1").alias("_s"), *[F.col(c) for c in SCORE_FIELDS]))
    return (sh.groupBy("student_id", code("start_term").alias("start_term"))
            .agg(best.alias("_best"))
            .select("student_id", "start_term",
                    *[F.col(f"_best.{c}").alias(c) for c in SCORE_FIELDS])
            .withColumn("home_college", upper_code("home_college")))


def known_term_orders(student_terms: DataFrame) -> DataFrame:
    """Distinct term orders present in student_terms (bounded by the calendar)."""
    return student_terms.select("term_order").distinct()


def with_outcomes(rows: DataFrame, student_terms: DataFrame) -> DataFrame:
    """Add ``retained``: whether each row's student enrolled for credit in the next main term.

    ``rows`` have student_id and start_term. Only start terms whose next term
    occurs in student_terms are kept; the set of term orders is a few dozen rows,
    so that semi join is broadcast.
    """
    due = rows.withColumn("_next", next_main_term_order(term_order_of_code("start_term")))
    st_c = canonical_student_terms(student_terms)
    enrolled = (st_c.filter(enrolled_credit(st_c))
                .select("student_id", F.col("term_order").alias("_next")).distinct()
                .withColumn("_hit", F.lit(1)))
    terms = F.broadcast(known_term_orders(student_terms).withColumnRenamed("term_order", "_next"))
    return (due.join(terms, "_next", "left_semi")
            .join(enrolled, ["student_id", "_next"], "left")
            .withColumn("retained", F.coalesce("_hit", F.lit(0)).cast("int")).drop("_next", "_hit"))


def attach_actuals(score_history: DataFrame, student_terms: DataFrame) -> DataFrame:
    """Latest stored scores with the actual next-term enrolment (0 when absent)."""
    return with_outcomes(latest_scores(score_history), student_terms).select(
        "student_id", "start_term", "home_college", "gateway_bridge", "score_1", "predicted_label", "retained")
