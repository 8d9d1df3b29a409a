"""What drop/add events say, kept up to date as they arrive: first registrations and section rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.text import code, norm
from retentio.operators.registration import first_registration
from retentio.session import work_dir
from retentio.sources.schemas import REGISTRATIONS
from retentio.sources.warehouse import read_table
from retentio.streaming.sources import read_stream
from retentio.streaming.upserts import KeyedTable, maintain


def earliest(rows: DataFrame) -> DataFrame:
    """The smallest offset of each student and term."""
    return rows.groupBy("student_id", "term").agg(F.min("first_reg").alias("first_reg"))


def first_registration_stream(spark: SparkSession, location: str, checkpoint: str | None = None,
                              output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Days from class start to each student's earliest credit enrolment in a term.

    Takes in the events that have arrived since the last run with this
    ``checkpoint`` and returns the table kept under ``output``. Each batch is
    reduced as a whole extract would be; the section table is read whole.
    """
    base = work_dir(spark, "first-registration-stream")
    table = KeyedTable(output or f"{base}/table", "student_id string, term string, first_reg int", earliest, "term")
    events = read_stream(spark, location, "registrations", REGISTRATIONS, max_files_per_trigger)
    sections = read_table(spark, location, "class_sections")
    maintain(table, events, lambda batch: first_registration(batch, sections), checkpoint or f"{base}/checkpoint")
    return table.read(spark)


def section_events(events: DataFrame) -> DataFrame:
    """Dated status changes, with the status in lower case."""
    return events.filter(F.col("status").isNotNull() & F.col("status_date").isNotNull()).select(
        F.col("colleague_id").alias("student_id"), code("term").alias("term"), "class_section",
        "status_date", "event_id", norm("status").alias("status"))


def latest_events(rows: DataFrame) -> DataFrame:
    """The latest event of each student in a section; of events at one time the larger event_id."""
    last = F.max(F.struct("status_date", "event_id", "status")).alias("last")
    return rows.groupBy("student_id", "term", "class_section").agg(last).select(
        "student_id", "term", "class_section", "last.*")


def section_roster_stream(spark: SparkSession, location: str, checkpoint: str | None = None,
                          output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Who is enrolled in which class section, and since when, as drop/add events arrive.

    Takes in the events that have arrived since the last run with this
    ``checkpoint``. Drops are kept under ``output`` too, so that an enrolment
    that arrives after a later drop adds nobody.
    """
    base = work_dir(spark, "section-roster-stream")
    schema = ("student_id string, term string, class_section string, status_date timestamp_ntz, event_id long, "
              "status string")
    table = KeyedTable(output or f"{base}/table", schema, latest_events, "term")
    events = read_stream(spark, location, "registrations", REGISTRATIONS, max_files_per_trigger)
    maintain(table, events, section_events, checkpoint or f"{base}/checkpoint")
    return table.read(spark).filter("status = 'e'").select(
        "student_id", "term", "class_section", F.col("status_date").alias("enrolled_at"))


# Independent check of the roster once all events have arrived.
SECTION_ROSTER_SQL = r"""
SELECT colleague_id AS student_id, upper(regexp_replace(term, '\s', '', 'g')) AS term, class_section,
       max(status_date) AS enrolled_at
FROM registrations WHERE status IS NOT NULL AND status_date IS NOT NULL
GROUP BY ALL HAVING arg_max(lower(rtrim(status)), (status_date, event_id)) = 'e'
"""
