"""Service indicators: bridge and gateway programme membership for one term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import code, code_literal, norm

BRIDGE_REASONS = ["bridg"]
GATEWAY_REASONS = ["gw1", "gwy"]
# The college whose students the gateway/bridge flag applies to.
GATEWAY_COLLEGE = "TR"


def programme_members(service_indicators: DataFrame, indicator_term: str) -> DataFrame:
    """One row per student flagged in ``indicator_term``: bridge and gateway 0/1.

    Indicators come from that single term and mark the student as a whole.
    """
    si = service_indicators.filter(code("term") == code_literal(indicator_term))
    reason = norm("reason")
    return (si.groupBy("student_id")
            .agg(F.max(reason.isin(BRIDGE_REASONS).cast("int")).alias("bridge"),
                 F.max(reason.isin(GATEWAY_REASONS).cast("int")).alias("gateway")))


def new_student_flag() -> F.Column:
    """1 for new or transferring students, or when the starting cohort is this term.

    Expects canonical rows (lower-case status, canonical codes).
    """
    cond = (F.col("retention_status").isin("new", "transfer in")
            | (F.col("starting_cohort_term") == F.col("term")))
    return F.coalesce(cond, F.lit(False)).cast("int")


def gateway_bridge_expr(bridge: str = "bridge", gateway: str = "gateway",
                        new_student: str = "new_student") -> F.Column:
    """(bridge OR (gateway AND new)) AND home college TR, as 0/1."""
    member = ((F.coalesce(F.col(bridge), F.lit(0)) == 1)
              | ((F.coalesce(F.col(gateway), F.lit(0)) == 1) & (F.col(new_student) == 1)))
    return F.coalesce(member & (F.col("home_college") == GATEWAY_COLLEGE), F.lit(False)).cast("int")


def gateway_bridge_flag(st_c: DataFrame, service_indicators: DataFrame,
                        indicator_term: str) -> DataFrame:
    """new_student and gateway_bridge per student-term; any row giving 1 wins."""
    members = programme_members(service_indicators, indicator_term)
    rows = (st_c.join(members, "student_id", "left")
            .withColumn("new_student", new_student_flag())
            .withColumn("gateway_bridge", gateway_bridge_expr()))
    return (rows.groupBy("student_id", "term_order")
            .agg(F.max("new_student").alias("new_student"),
                 F.max("gateway_bridge").alias("gateway_bridge")))
