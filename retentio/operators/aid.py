"""Pell eligibility for a term's aid year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.terms import AID_YEAR_OFFSET, aid_year, season_of_code
from retentio.functions.text import norm

PELL_PROGRAMME = "pell"


def pell_candidates(financial_aid: DataFrame) -> DataFrame:
    """Distinct (student_id, aid_year) with a Pell row whose candidacy is yes."""
    return (financial_aid.filter((norm("federal_id") == PELL_PROGRAMME)
                                 & (norm("pell_candidacy") == "yes"))
            .select("student_id", "aid_year").dropDuplicates())


def pell_eligibility(keys: DataFrame, financial_aid: DataFrame,
                     offsets: dict[str, int] | None = None) -> DataFrame:
    """Flag (student_id, term) rows whose student is a Pell candidate that aid year.

    ``keys`` holds distinct (student_id, term) with canonical codes; only seasons
    with an aid-year offset are kept. A code with a non-numeric year gets aid
    year NULL and flag 0.
    """
    offsets = offsets or AID_YEAR_OFFSET
    k = (keys.filter(season_of_code("term").isin(list(offsets)))
         .withColumn("aid_year", aid_year("term", offsets)))
    pell = pell_candidates(financial_aid).withColumn("_pell", F.lit(1))
    return (k.join(pell.hint("merge"), ["student_id", "aid_year"], "left")
            .select("student_id", "term", "aid_year",
                    F.coalesce("_pell", F.lit(0)).cast("int").alias("pell_eligible")))
