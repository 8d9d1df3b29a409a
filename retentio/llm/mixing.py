"""Mixing sources to target weights.

Each source's words are laid end to end and cut into blocks of a fixed length.
Every shard of the mix draws how many blocks it takes from each source, and a
pseudorandom permutation of the source's block numbers says which. A draw needs
only the sources' sizes, and the blocks are then joined by number, so the mix
can be computed again, or in part, without reading anything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.tables import documents, running_total, whole_text, written

#: Relative weights, given to the sources in order and repeated.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word of the corpus, and most uses of one source.
TOTAL_SHARE, MOST_PASSES = 1.5, 2
BLOCK_WORDS = 256
#: Shards hold at least so many blocks, and there are at most so many shards.
SHARD_BLOCKS, MOST_SHARDS = 4096, 4096
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, null last, share the total by weight. A source
    gives at most ``MOST_PASSES`` times its words; what is beyond goes to the
    others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    left, wanted, open_sources = TOTAL_SHARE * sum(sizes.values()), {}, set(order)
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if each * weight[s] > MOST_PASSES * sizes[s]}
        if not full:
            return wanted | {s: each * weight[s] for s in open_sources}
        for s in full:
            wanted[s] = float(MOST_PASSES * sizes[s])
            left -= wanted[s]
        open_sources -= full
    return wanted


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The images of ``index`` under a pseudorandom permutation of range(size).

    Four Feistel rounds permute the smallest range of an even number of bits that
    covers ``size``; numbers that fall outside are permuted again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in range(4):
            mixed = (right + np.uint64((seed * 4 + key + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def draw_shards(quotas: np.ndarray, seed: int = 0) -> list[tuple[int, int, int, int]]:
    """Multinomial counts of each source in every shard: (shard, source, first, count).

    The chances follow what each source has left of its quota, so that over all
    shards every source gives exactly its quota. ``first`` numbers the draws of a
    source through.
    """
    rng, left, total = np.random.default_rng(seed), quotas.copy(), int(quotas.sum())
    size = max(SHARD_BLOCKS, -(-total // MOST_SHARDS))
    rows = []
    for shard in range(-(-total // size)):
        count = np.zeros_like(left)
        while (missing := min(size, int(left.sum()) + int(count.sum())) - int(count.sum())) > 0:
            more = np.minimum(rng.multinomial(missing, left / left.sum()), left)
            count, left = count + more, left - more
        first = quotas - left - count
        rows += [(shard, int(s), int(first[s]), int(count[s])) for s in np.flatnonzero(count)]
    return rows


def draws(spark: SparkSession, words: list[int], wanted: list[float]) -> DataFrame:
    """The blocks in the mix: shard, slot, source_no, turn, block. ``turn`` counts a block's uses."""
    blocks = np.array([-(-n // BLOCK_WORDS) for n in words], dtype=np.int64)
    share = np.divide(wanted, words, out=np.zeros(len(words)), where=np.array(words) > 0)
    quotas = np.minimum(np.rint(share * blocks).astype(np.int64), MOST_PASSES * blocks)

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = int(blocks[row.source_no])
                for start in range(row.first, row.first + row.count, 1 << 18):
                    number = np.arange(start, min(start + (1 << 18), row.first + row.count))
                    turn, index = number // n, number % n
                    block = np.empty_like(index)
                    for t in np.unique(turn):
                        block[turn == t] = permuted(index[turn == t], n, int(row.source_no * MOST_PASSES + t))
                    place = permuted(row.before + number - row.first, int(row.shard_size), int(row.shard))
                    yield pd.DataFrame({"shard": row.shard, "slot": place, "source_no": row.source_no,
                                        "turn": turn, "block": block})

    rows = pd.DataFrame(draw_shards(quotas), columns=["shard", "source_no", "first", "count"], dtype="int64")
    rows["shard_size"] = rows.groupby("shard")["count"].transform("sum")
    rows["before"] = rows.groupby("shard")["count"].cumsum() - rows["count"]
    schema = "shard long, source_no long, first long, count long, shard_size long, before long"
    return (spark.createDataFrame(rows, schema).repartition("shard", "source_no")
            .mapInPandas(slots, "shard long, slot long, source_no long, turn long, block long"))


def plan(docs: DataFrame, *carried: str) -> tuple[DataFrame, DataFrame]:
    """Where each document lies in its source's row of words, and the blocks drawn.

    The documents come back with the ``carried`` columns as the struct ``row``
    and with size, source_no, source_size, target, place (numbers the documents
    of a source) and start (words of the source before this document).
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*carried).alias("row"), F.col("source").alias("_source"), "doc_id",
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"), F.xxhash64("text").alias("_tie"))
    sizes = {r["_source"]: r["size"] for r in sized.groupBy("_source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(sizes)
    order = sorted(sizes, key=lambda s: (s is None, s))
    table = spark.createDataFrame(
        [(s, i, sizes[s], wanted[s]) for i, s in enumerate(order)],
        f"_name {docs.schema['source'].dataType.simpleString()}, source_no long, source_size long, target double")
    known = sized.join(table, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name", "_source")
    by = ["source_no"], ["doc_id", "_tie"]
    placed = running_total(known, *by, F.col("size"), "start")
    placed = written(running_total(placed, *by, F.lit(1), "place").drop("doc_id", "_tie"), "mix-documents")
    return placed, draws(spark, [sizes[s] for s in order], [wanted[s] for s in order])


def blocks_of(placed: DataFrame) -> DataFrame:
    """One row for each document and block it reaches into; an empty document gets a block of its own."""
    size, start = F.col("size"), F.col("start")
    blocks = F.when(size > 0, F.sequence(F.floor(start / BLOCK_WORDS), F.floor((start + size - 1) / BLOCK_WORDS)))
    first = F.greatest(start, F.col("block") * BLOCK_WORDS) - start
    last = F.least(start + size, (F.col("block") + 1) * BLOCK_WORDS) - start
    return (placed.withColumn("block", F.explode(F.coalesce(blocks, F.array(-1 - F.col("place")))))
            .withColumn("first", F.when(size > 0, first).otherwise(0))
            .withColumn("last", F.when(size > 0, last).otherwise(0)))


def words_taken(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    One row per input row: doc_id, size, source_size, target, taken. Null texts
    have size 0; a null source counts as a source, the last in order; an empty
    table gives no rows.
    """
    placed, drawn = plan(docs, "doc_id")
    uses = drawn.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    return (blocks_of(placed).join(uses, ["source_no", "block"], "left")
            .groupBy("source_no", "place", "row", "size", "source_size", "target")
            .agg(F.sum((F.col("last") - F.col("first")) * F.coalesce("uses", F.lit(0))).alias("taken"))
            .select("row.doc_id", "size", "source_size", "target", "taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document comes once for each time that the mix passes over its source and
    takes words from it, with the text cut to the words taken; the text stays as
    it is where all are taken. n_chars, if there is such a column, follows the text.
    """
    # Places and blocks are worked out by number, so that the texts are shuffled only once.
    numbered = written(docs.withColumn("_number", F.monotonically_increasing_id()), "mix-texts")
    placed, drawn = plan(numbered, "_number")
    parts = (blocks_of(placed).join(drawn, ["source_no", "block"])
             .groupBy(F.col("row._number").alias("_number"), F.col("size").alias("_size"), "turn")
             .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_parts")).drop("turn"))

    @F.pandas_udf("string")
    def taken(text: pd.Series, size: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for whole, n, ranges in zip(text, size, parts, strict=True):
            if sum(r["last"] - r["first"] for r in ranges) < n:
                spans = [m.span() for m in re.finditer(WORD, whole)]
                joined: list[list[int]] = []
                for r in ranges:
                    if joined and joined[-1][1] == r["first"]:
                        joined[-1][1] = r["last"]
                    else:
                        joined.append([r["first"], r["last"]])
                whole = "\n".join(whole[spans[a][0]:spans[b - 1][1]] for a, b in joined)
            out.append(whole)
        return pd.Series(out, dtype=object)

    mixed = numbered.join(parts, "_number").withColumn("_text", taken("text", "_size", "_parts"))
    replaced = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return mixed.select(*[replaced.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """What the mix takes from every document, beside its source's size and target."""
    return words_taken(documents(spark, location).select("doc_id", "text", "source"))
