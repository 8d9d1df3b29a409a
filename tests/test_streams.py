"""Tables kept up to date from streams against the batch jobs, with late, repeated and interrupted batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retentio.oracle import duckdb_frame, frames_differ
from retentio.plans import evaluation, reports
from retentio.session import work_dir
from retentio.sources.schemas import REGISTRATIONS
from retentio.streaming import registration_stream, unscored_stream
from retentio.streaming.upserts import KeyedTable


def same_rows(one, other) -> bool:
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


@pytest.fixture(scope="module")
def staged(spark, data_dir) -> str:
    """The odd extract with its streamed relations cut into files, some rows out of order."""
    target = work_dir(spark, "staged")
    for name in ("registrations", "student_terms", "class_sections", "degrees", "score_history"):
        rows = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        rows.repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("stream,batch", [
    (registration_stream.first_registration_stream, reports.first_registration),
    (unscored_stream.unscored_students_stream, evaluation.unscored_students)])
def test_streams_equal_batch_jobs_after_a_restart(spark, staged, stream, batch):
    base = work_dir(spark, "stream-test")
    again = {"checkpoint": f"{base}/checkpoint", "output": f"{base}/table"}
    assert same_rows(stream(spark, staged, max_files_per_trigger=1, **again), batch(spark, staged))
    assert same_rows(stream(spark, staged, **again), batch(spark, staged))


def test_roster_equals_the_latest_events(spark, data_dir):
    location = f"{data_dir}/odd"
    got = registration_stream.section_roster_stream(spark, location)
    want = duckdb_frame(location, registration_stream.SECTION_ROSTER_SQL)
    assert not frames_differ(got, want, ["student_id", "term", "class_section"])


def event(number: int, student: str, term: str, status: str | None, day: int | None) -> tuple:
    """A made-up event in section X."""
    return (number, student, term, "X", status, None, day and dt.datetime(2024, 1, day, 9))


def test_late_drops_replays_and_new_terms(spark):
    base = work_dir(spark, "roster-test")
    again = {"checkpoint": f"{base}/checkpoint", "output": f"{base}/table"}

    def arrive(*events: tuple) -> list[tuple]:
        rows = spark.createDataFrame(list(events), REGISTRATIONS)
        rows.coalesce(1).write.mode("append").parquet(f"{base}/registrations.parquet")
        roster = registration_stream.section_roster_stream(spark, base, **again).collect()
        return sorted((r.student_id, r.term, r.enrolled_at.day) for r in roster)

    first = arrive(event(2, "a", "2024SP", "D", 5), event(3, "b", "2024sp", "E ", 3), event(4, "c", "2024SP", None, 4))
    assert first == [("b", "2024SP", 3)]
    # An enrolment from before the drop, a repeated event, and one without a date.
    assert arrive(event(1, "a", "2024SP", "E", 2), event(3, "b", "2024SP", "E", 3),
                  event(9, "b", "2024SP", "D", None)) == first
    before = {entry.path for entry in os.scandir(f"{base}/table".removeprefix("file:")) if "=" in entry.name}
    assert arrive(event(5, "a", "2024 FA", "E", 7)) == [("a", "2024FA", 7), ("b", "2024SP", 3)]
    untouched = os.listdir(next(iter(before)))
    assert len(before) == 1 and len([name for name in untouched if name.startswith("batch=")]) == 2
    # Of two events at one time the larger id counts.
    assert arrive(event(6, "b", "2024SP", "D", 3)) == [("a", "2024FA", 7)]


def test_a_batch_run_again_replaces_itself_and_compacting_changes_nothing(spark):
    base = work_dir(spark, "upsert-test")

    def smallest(rows):
        return rows.groupBy("k", "part").agg(F.min("v").alias("v"))

    table = KeyedTable(f"{base}/table", "k int, part string, v int", smallest, "part")

    def rows(*made: tuple):
        return spark.createDataFrame(list(made), "k int, part string, v int")

    assert table.read(spark).count() == 0
    table.write(rows((1, "p", 5), (1, "p", 4), (2, "q", 1)), 0)
    table.write(rows((1, "p", 3), (3, "p", 9)), 1)
    table.write(rows((1, "p", 3), (3, "p", 9)), 1)
    want = [(1, "p", 3), (2, "q", 1), (3, "p", 9)]
    assert sorted(map(tuple, table.read(spark).collect())) == want
    compacted = table.compact(spark, f"{base}/compacted")
    assert sorted(map(tuple, compacted.read(spark).collect())) == want
    compacted.write(rows((3, "p", 2)), 2)
    assert sorted(map(tuple, compacted.read(spark).collect())) == [(1, "p", 3), (2, "q", 1), (3, "p", 2)]
