"""Packing documents into training sequences of a fixed length.

Only the *lengths* decide how well documents fit together, and there are at
most ``capacity`` different lengths. So the search works on the count of each
length, which stays small however many documents there are, and its result, a
list of bin layouts with the number of bins of each, is laid over the documents
by their place among those of equal length.

The search is a grouping genetic algorithm. A crossover takes well-filled bins
whole from one parent, drops from the other parent the bins that would use a
document twice, and puts the documents left over where they fit best. Islands
evolve apart as Spark tasks and hand their best packing on between epochs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.subwords import tokenizer_for
from retentio.llm.tables import documents, running_total, vocabulary_file, whole_text, written

CAPACITY = 2048
#: Closes every document.
END_ID = 0

#: A layout is the tuple of lengths in a bin; a packing counts the bins of each layout.
Layout = tuple[int, ...]
Packing = dict[Layout, int]


def pieces(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY,
           with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for,
    ids (binary: little-endian unsigned 32-bit integers). A null or empty text is
    the end id alone. Other columns of ``docs`` are left out.
    """
    with open(vocabulary_file("word_bpe_49k.json", vocabulary_path), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_for(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokenizer.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(columns)])
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": batch["doc_id"].dtype})
        tokenizer.forget()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
                         + ", ids binary" * with_ids))


def best_fit(order: list[int], counts: dict[int, int], packing: Packing, capacity: int) -> Packing:
    """Put ``counts`` documents of each length into the fullest bins that take them.

    Lengths are placed in the given order, into the open bins of ``packing``
    first; equal bins are filled together, so the work depends on the number of
    different lengths and layouts, not on the number of documents.
    """
    layouts = Counter(packing)
    open_bins = sorted((capacity - sum(layout), layout) for layout in packing)
    for length in order:
        left = counts.get(length, 0)
        while left:
            at = bisect_left(open_bins, (length,))
            if at < len(open_bins):
                room, layout = open_bins[at]
            else:
                room, layout = capacity, ()
            each = min(room // length, left)
            bins = left // each if not layout else min(layouts[layout], left // each)
            if layout:
                layouts[layout] -= bins
                if not layouts[layout]:
                    del layouts[layout], open_bins[at]
            grown = tuple(sorted(layout + (length,) * each, reverse=True))
            if grown not in layouts:
                insort(open_bins, (room - each * length, grown))
            layouts[grown] += bins
            left -= bins * each
    return dict(layouts)


def remaining_after(kept: Packing, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each length ``kept`` leaves out."""
    left = Counter(counts)
    for layout, bins in kept.items():
        for length in layout:
            left[length] -= bins
    return {length: n for length, n in left.items() if n}


def affordable(packing: Packing, left: dict[int, int]) -> Packing:
    """As many whole bins of ``packing``, fullest first, as the documents ``left`` allow."""
    left, kept = Counter(left), {}
    for layout in sorted(packing, key=sum, reverse=True):
        needs = Counter(layout)
        bins = min(packing[layout], *(left[length] // n for length, n in needs.items()))
        if bins > 0:
            kept[layout] = bins
            for length, n in needs.items():
                left[length] -= n * bins
    return kept


def crossover(first: Packing, second: Packing, counts: dict[int, int], capacity: int,
              rng: np.random.Generator) -> Packing:
    """Whole well-filled bins of ``second`` injected into ``first``."""
    ranked = sorted(second, key=sum, reverse=True)
    share = rng.uniform(0.2, 0.8)
    injected = {layout: second[layout] for layout in ranked[:max(1, len(ranked) * 3 // 4)]
                if rng.random() < share}
    child = Counter(injected)
    child.update(affordable(first, remaining_after(injected, counts)))
    displaced = remaining_after(child, counts)
    return best_fit(placing_order(displaced, rng), displaced, dict(child), capacity)


def placing_order(lengths: dict[int, int], rng: np.random.Generator | None = None) -> list[int]:
    """Longest first; with a generator, a little out of order so that packings differ."""
    if rng is None:
        return sorted(lengths, reverse=True)
    spread = rng.choice([0.02, 0.1, 0.3])
    return sorted(lengths, key=lambda n: n * (1 + spread * rng.standard_normal()), reverse=True)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, fuller bins beside emptier ones. Smaller is better."""
    return (sum(packing.values()),
            -sum(bins * (sum(layout) / capacity) ** 2 for layout, bins in packing.items()))


def evolve(counts: dict[int, int], elites: list[Packing], capacity: int, seed: int,
           population: int = 8, generations: int = 12) -> Packing:
    """One island: evolve packings from ``elites`` and return the best."""
    rng = np.random.default_rng(seed)
    least = -(-sum(n * length for length, n in counts.items()) // capacity)
    alive = [*elites, best_fit(placing_order(counts), counts, {}, capacity)]
    while len(alive) < population:
        alive.append(best_fit(placing_order(counts, rng), counts, {}, capacity))
    for _ in range(generations):
        alive.sort(key=lambda p: fitness(p, capacity))
        if sum(alive[0].values()) <= least:
            break
        parents = alive[:population // 2]
        children = [crossover(parents[a], parents[b], counts, capacity, rng)
                    for a, b in rng.integers(len(parents), size=(population - len(parents), 2))]
        alive = parents + children
    return min(alive, key=lambda p: fitness(p, capacity))


def search(spark: SparkSession, counts: dict[int, int], capacity: int = CAPACITY,
           islands: int = 4, epochs: int = 3) -> Packing:
    """Evolve packings on ``islands`` tasks; each receives its neighbour's best between epochs."""
    best: dict[int, Packing] = {}
    for epoch in range(epochs if counts else 0):
        arriving = {i: [best[j] for j in {i, (i + 1) % islands} if j in best] for i in range(islands)}

        def live(batches: Iterator[pd.DataFrame], epoch=epoch, arriving=arriving) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for island in batch["id"]:
                    packing = evolve(counts, arriving[island], capacity, seed=1000 * epoch + island)
                    yield pd.DataFrame({"island": island, "layout": [list(x) for x in packing],
                                        "bins": list(packing.values())})

        rows = (spark.range(0, islands, 1, islands)
                .mapInPandas(live, "island long, layout array<int>, bins long").collect())
        best = {i: {} for i in range(islands)}
        for row in rows:
            best[row["island"]][tuple(row["layout"])] = row["bins"]
    return min(best.values(), key=lambda p: fitness(p, capacity), default={})


def lay_out(packing: Packing) -> pd.DataFrame:
    """Ranges of places: from ``first`` on, pieces of ``length`` go to ``sequence``, ``sequence`` + 1, ..."""
    rows, used, sequence = [], Counter(), 0
    for layout, bins in packing.items():
        offset = 0
        for length in layout:
            rows.append((length, used[length], sequence, offset))
            used[length] += bins
            offset += length
        sequence += bins
    slots = pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "first"], ignore_index=True)


def pack(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY,
         with_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` ids as the search finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. ``with_ids`` adds the ids themselves: those of a sequence's pieces,
    joined in order of their offset, are the sequence. Repeated rows are packed as often as they occur, rows with a null id
    like any other; an empty table gives no rows. Every sequence is filled
    without gaps from offset 0.
    """
    cut = written(pieces(docs, vocabulary_path, capacity, with_ids), "pieces")
    counts = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    slots = lay_out(search(docs.sparkSession, counts, capacity))
    span = 1 << 44
    keys = (slots["length"] * span + slots["first"]).to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(keys, (batch["length"] * span + batch["place"]).to_numpy(), side="right") - 1
            slot = slots.iloc[at]
            batch["sequence_id"] = slot["sequence"].to_numpy() + batch["place"].to_numpy() - slot["first"].to_numpy()
            batch["offset"] = slot["offset"].to_numpy()
            yield batch.drop(columns="place")

    names = cut.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    placed = running_total(cut, ["length"], ["doc_id", "piece", "ids_crc32"], F.lit(1), "place")
    return (placed.select(*names, "place")
            .mapInPandas(place, f"{schema}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack(documents(spark, location))
