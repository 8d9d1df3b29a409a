"""Days from class start to a student's first credit enrolment in a term.

Registrations are the largest relation and one open-entry section can hold a
large share of all rows. The plan therefore (1) filters and collapses replayed
events to one row per student, term and section in a map-side partial
aggregate, and (2) joins the sections on a salted key: each section row is
replicated ``salt_buckets`` times and each registration row picks one copy by
a hash of the student, so a hot section is spread over that many tasks instead
of one. Sections missing from the section table stay as unmatched rows. The
copies are shuffled, never broadcast: the driver would have to hold them all,
and Spark estimates their size without the replication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.text import code, norm

DEFAULT_SALT_BUCKETS = 16


def credit_enrolments(registrations: DataFrame) -> DataFrame:
    """Earliest status day per student, term and section among ``E``/``cred`` events."""
    events = registrations.filter((norm("status") == "e") & (norm("academic_level") == "cred"))
    return (events.select(F.col("colleague_id").alias("student_id"), code("term").alias("term"),
                          "class_section", F.to_date("status_date").alias("status_day"))
            .groupBy("student_id", "term", "class_section")
            .agg(F.min("status_day").alias("status_day")))


def salted_lookup(facts: DataFrame, dims: DataFrame, key: str, salt_of: F.Column,
                  buckets: int) -> DataFrame:
    """Left join ``facts`` to a one-row-per-key dimension on a salted key.

    The dimension is replicated ``buckets`` times (it is the small side of the
    relationship), and each fact row carries ``pmod(salt_of, buckets)``, so
    every key's fact rows spread over ``buckets`` join partitions.
    """
    salted_dims = dims.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    salted_facts = facts.withColumn("_salt", F.pmod(salt_of, F.lit(buckets)).cast("int"))
    return salted_facts.join(salted_dims.hint("merge"), [key, "_salt"], "left").drop("_salt")


def first_registration(registrations: DataFrame, class_sections: DataFrame,
                       salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Smallest (status day - section start) in days per student and term.

    NULL when no enrolment of the student-term matches a section with a start
    date and a status date. Offsets count midnights crossed, from the date part
    of the stored wall-clock time.
    """
    enrol = credit_enrolments(registrations)
    sections = class_sections.select("class_section", "start_date")
    joined = salted_lookup(enrol, sections, "class_section",
                           F.xxhash64("student_id", "term"), salt_buckets)
    return (joined.groupBy("student_id", "term")
            .agg(F.min(F.datediff("status_day", "start_date")).cast("int").alias("first_reg")))
