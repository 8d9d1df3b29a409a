"""Text comparison as the warehouse does it: case and trailing spaces do not count."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Lower-cased text without trailing spaces, for comparisons."""
    return F.lower(F.rtrim(_col(c)))


def norm_in(c: Column | str, values: Iterable[str]) -> Column:
    """``norm(c) IN values`` with the values normalised the same way.

    NULL input gives NULL, so a filter on it drops the row (three-valued logic).
    """
    return norm(c).isin([v.rstrip().lower() for v in values])


def code(c: Column | str) -> Column:
    """A term code in canonical form: upper case, all white space removed."""
    return F.upper(F.regexp_replace(_col(c), r"\s", ""))


def upper_code(c: Column | str) -> Column:
    """Short upper-case codes such as colleges: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def code_literal(value: str) -> str:
    """The canonical form of a term code given as a Python string."""
    return "".join(value.split()).upper()
