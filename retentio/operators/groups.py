"""Combinations of attributes that go with an unusually low rate of some outcome."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bits_of(flags: int) -> Column:
    """The numbers 0 to ``flags`` - 1 as an array."""
    return F.array(*[F.lit(i) for i in range(flags)])


def has(mask: str | Column, bit: Column) -> Column:
    mask = F.col(mask) if isinstance(mask, str) else mask
    return F.getbit(mask, bit) == 1


def frequent_sets(patterns: DataFrame, flags: int, least: float) -> DataFrame:
    """members (bits of a set of flags), n and hits for every set that ``least`` rows or more have in full.

    ``patterns`` holds each combination of flags once, as bits in ``pattern``, with
    its rows and hits. A set can only be frequent if it is so without its last
    flag, so sets grow by one flag at a time, along the patterns that hold them.
    """
    held = patterns.select("pattern", "n", "hits", F.lit(0).cast("long").alias("members"), F.lit(-1).alias("last"))
    found = []
    while True:
        # No more steps than flags; the work of each follows the different patterns, not the rows.
        longer = held.select("pattern", "n", "hits", "members", F.explode(F.filter(
            bits_of(flags), lambda i: (i > F.col("last")) & has("pattern", i))).alias("last")).withColumn(
            "members", F.col("members").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("last"))))
        frequent = (longer.groupBy("members").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
                    .filter(F.col("n") >= least).checkpoint())
        if frequent.isEmpty():
            break
        found.append(frequent)
        held = longer.join(frequent.select("members"), "members", "left_semi").checkpoint()
    none = patterns.filter("false").select(F.col("pattern").alias("members"), "n", "hits")
    return reduce(DataFrame.unionAll, found, none)


def low_rate_groups(rows: DataFrame, flags: Sequence[str], outcome: str, min_percent: float = 1.0) -> DataFrame:
    """Sets of flags whose rows have a lower rate of ``outcome`` than without any one of the flags.

    A set's rows are those where all its flags are 1. Sets with fewer than
    ``min_percent`` per cent of all rows are left out. Returns flags (names in
    alphabetical order, joined by ' + '), size, n, hits and rate.
    """
    names = sorted(flags)
    pattern = reduce(Column.bitwiseOR, [F.when(F.col(c) == 1, F.lit(1 << i)).otherwise(0).cast("long")
                                        for i, c in enumerate(names)])
    patterns = rows.groupBy(pattern.alias("pattern")).agg(
        F.count("*").alias("n"), F.count_if(F.col(outcome) == 1).alias("hits")).checkpoint()
    total = patterns.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"))
    sets = frequent_sets(patterns, len(names), total.first()["n"] * min_percent / 100)
    wider = sets.unionByName(total.withColumn("members", F.lit(0).cast("long"))).select(
        F.col("members").alias("without"), F.col("n").alias("n_without"), F.col("hits").alias("hits_without"))
    inside = F.filter(bits_of(len(names)), lambda i: has("members", i))
    less = F.col("members") - F.call_function("shiftleft", F.lit(1).cast("long"), F.col("left_out"))
    # Whole numbers, so that equal rates are equal.
    lower = F.col("hits") * F.col("n_without") < F.col("hits_without") * F.col("n")
    kept = (sets.withColumn("left_out", F.explode(inside)).withColumn("without", less).join(wider, "without")
            .groupBy("members", "n", "hits").agg(F.bool_and(lower).alias("_lower")).filter("_lower"))
    labels = F.array(*[F.lit(c) for c in names])
    return kept.select(F.array_join(F.transform(inside, lambda i: F.get(labels, i)), " + ").alias("flags"),
                       F.size(inside).alias("size"), "n", "hits", (F.col("hits") / F.col("n")).alias("rate"))
