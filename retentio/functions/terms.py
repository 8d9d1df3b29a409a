"""The academic calendar.

A term code is a year and a season, such as ``2023SP``. Its order is
``academic_start_year * 100 + slot`` with fall 2, spring 3 and summer 4, so
2022FA = 202202, 2023SP = 202203 and 2023SU = 202204. The next main term after
a fall is the spring at order + 1; after a spring it is the fall at order + 99,
skipping the summer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions.text import code, code_literal

# Season suffix -> (slot in the term order, years to subtract for the academic start year)
SEASONS = {"FA": (2, 0), "SP": (3, 1), "SU": (4, 1)}

# Offsets from a main term to the next main term, by slot: fall -> spring, spring -> fall.
NEXT_MAIN_TERM_OFFSET = {2: 1, 3: 99}

# Aid year of a term relative to the year in its code: spring terms belong to the
# aid year of their calendar year, fall terms to the next one.
AID_YEAR_OFFSET = {"SP": 0, "FA": 1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_year(term: Column | str) -> Column:
    """The year of a term code, NULL when it is not a number."""
    return F.substring(code(term), 1, 4).try_cast("int")


def season_of_code(term: Column | str) -> Column:
    """The season suffix (``FA``, ``SP``, ``SU``) of a term code."""
    return F.substring(code(term), 5, 2)


def term_order_of_code(term: Column | str) -> Column:
    """Term order of a code; NULL for an unknown season or a non-numeric year."""
    year = code_year(term)
    season = season_of_code(term)
    expr = None
    for suffix, (slot, back) in SEASONS.items():
        value = (year - F.lit(back)) * 100 + F.lit(slot)
        expr = F.when(season == suffix, value) if expr is None else expr.when(season == suffix, value)
    return expr.cast("int")


def term_slot(order: Column | str) -> Column:
    """The season slot of a term order (2 fall, 3 spring, 4 summer)."""
    return F.pmod(_col(order), F.lit(100))


def next_main_term_order(order: Column | str, offsets: dict[int, int] | None = None) -> Column:
    """Order of the next main term, NULL for slots without an offset (summers)."""
    offsets = offsets or NEXT_MAIN_TERM_OFFSET
    slot = term_slot(order)
    expr = None
    for s, off in offsets.items():
        value = _col(order) + F.lit(off)
        expr = F.when(slot == s, value) if expr is None else expr.when(slot == s, value)
    return expr.cast("int")


def aid_year(term: Column | str, offsets: dict[str, int] | None = None) -> Column:
    """Aid year of a term code; NULL for seasons without an offset or a bad year."""
    offsets = offsets or AID_YEAR_OFFSET
    season = season_of_code(term)
    year = code_year(term)
    expr = None
    for suffix, off in offsets.items():
        value = year + F.lit(off)
        expr = F.when(season == suffix, value) if expr is None else expr.when(season == suffix, value)
    return expr.cast("int")


def main_term_number(order: Column | str) -> Column:
    """Falls and springs counted in order, so that the next main term is one more.

    A summer counts as the fall after it.
    """
    return (F.floor(_col(order) / 100) * 2 + term_slot(order) - 2).cast("int")


def main_term_order(number: Column | str) -> Column:
    """The term order of a fall or spring, from its number."""
    return (F.floor(_col(number) / 2) * 100 + F.pmod(_col(number), F.lit(2)) + 2).cast("int")


def next_main_term(term: str) -> str:
    """The code of the main term after a fall or spring: 2024SP -> 2024FA -> 2025SP."""
    term = code_literal(term)
    year, season = int(term[:4]), term[4:]
    return {"SP": f"{year}FA", "FA": f"{year + 1}SP"}[season]
