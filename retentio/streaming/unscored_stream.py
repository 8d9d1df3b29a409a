"""Eligible current-term students still without a stored score, as their rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators.cohort import canonical_student_terms, filter_terms
from retentio.plans.evaluation import DEFAULT_TERM, without_score
from retentio.session import work_dir
from retentio.sources.schemas import STUDENT_TERMS
from retentio.sources.warehouse import read_table
from retentio.streaming.sources import read_stream
from retentio.streaming.upserts import KeyedTable, maintain


def unscored_students_stream(spark: SparkSession, location: str, term: str = DEFAULT_TERM,
                             checkpoint: str | None = None, output: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The students of a term who still wait for a score.

    Takes in the student-term rows that have arrived since the last run with this
    ``checkpoint``. The different rows of the term are kept under ``output``, so a
    student-term that turns out to have conflicting rows leaves the list, as in
    the batch job. Degrees and stored scores are read whole.
    """
    base = work_dir(spark, "unscored-stream")
    table = KeyedTable(output or f"{base}/table", STUDENT_TERMS, DataFrame.distinct, "term")
    rows = read_stream(spark, location, "student_terms", STUDENT_TERMS, max_files_per_trigger)
    maintain(table, rows, lambda batch: canonical_student_terms(filter_terms(batch, [term])),
             checkpoint or f"{base}/checkpoint")
    return without_score(table.read(spark), read_table(spark, location, "degrees"),
                         read_table(spark, location, "score_history"), term)
