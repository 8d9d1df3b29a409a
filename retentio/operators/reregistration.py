"""Who holds a registration at the end of each week, rebuilt from drop/add events.

A student's history in a section becomes intervals of weeks during which the
section is held. Sweeping over the ends of a student's intervals tells when the
first section is taken up and when the last one is given up; only these changes
are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.text import code, code_literal, norm


def weekly_holds(registrations: DataFrame, term: str) -> DataFrame:
    """Changes of each student's number of held sections: student_id, week (its Monday), change.

    Credit events of ``term`` with a status and a date count. What stands at the
    end of a week is the section's latest event, by time and then event_id, so
    replayed events change nothing. Weeks with events but no change give 0.
    """
    events = registrations.filter(
        (code("term") == code_literal(term)) & (norm("academic_level") == "cred")
        & F.col("status").isNotNull() & F.col("status_date").isNotNull())
    last = F.max(F.struct("status_date", "event_id", norm("status").alias("status")))
    per_week = (events.groupBy(F.col("colleague_id").alias("student_id"), "class_section",
                               F.trunc("status_date", "week").alias("week"))
                .agg((last["status"] == "e").cast("int").alias("held")))
    before = F.lag("held", 1, 0).over(Window.partitionBy("student_id", "class_section").orderBy("week"))
    return per_week.select("student_id", "week", (F.col("held") - before).alias("change"))


def registered_students(holds: DataFrame) -> DataFrame:
    """When each student begins (1) or ceases (-1) to hold any section: student_id, week, change."""
    weekly = holds.groupBy("student_id", "week").agg(F.sum("change").alias("change"))
    held = F.sum("change").over(Window.partitionBy("student_id").orderBy("week"))
    now, then = (held > 0).cast("int"), (held - F.col("change") > 0).cast("int")
    return weekly.select("student_id", "week", (now - then).alias("change"))


def weekly_progress(students: DataFrame, registrations: DataFrame, term: str, by: list[str]) -> DataFrame:
    """Students of each group who hold a registration for ``term``, week by week.

    ``students`` has one row per student_id with the columns ``by``, where NULL
    is a group of its own. Every group gets a row for each week from the first to
    the last event of any of the students; without events there are no rows.
    """
    events = registrations.join(students.select(F.col("student_id").alias("colleague_id")), "colleague_id", "left_semi")
    changes = registered_students(weekly_holds(events, term))
    weekly = students.join(changes, "student_id").groupBy(*by, "week").agg(F.sum("change").alias("change"))
    sizes = students.groupBy(*by).agg(F.count(F.lit(1)).alias("students"))
    # From here on there is at most one row for each group and week of the calendar.
    groups = (sizes.unionByName(weekly, allowMissingColumns=True).groupBy(*by)
              .agg(F.sum("students").alias("students"),
                   F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", "change"))).alias("changes")))
    everywhere = Window.partitionBy(F.lit(0))
    first, last = F.min(F.array_min("changes.week")).over(everywhere), F.max(F.array_max("changes.week")).over(everywhere)
    weeks = (groups.withColumn("first", first).withColumn("last", last)
             .withColumn("week", F.explode(F.sequence("first", "last", F.expr("interval 7 days")))))
    so_far = F.filter("changes", lambda change: change["week"] <= F.col("week"))
    registered = F.aggregate(so_far, F.lit(0).cast("long"), lambda total, change: total + change["change"])
    return weeks.select(*by, "week", "students", registered.alias("registered"),
                        (registered / F.col("students")).alias("share"))
