"""Spans found in texts: arrays of (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long>>"
Span = tuple[str, int, int]


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by the kind's place in ``kinds``; kinds not listed come last."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], rank.get(s[0], len(rank)), s[0], s[2]))


def of_kinds(spans: str, kinds: Iterable[str]) -> Column:
    """The spans whose kind is one of ``kinds``."""
    wanted = list(kinds)
    return F.filter(spans, lambda s: s["kind"].isin(wanted))


def as_text(spans: Column | str) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
