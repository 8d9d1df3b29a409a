"""Near duplicates: documents that share most of their five-word shingles.

A document is a multiset of shingles. BagMinHash signatures agree in a share of
their slots that estimates the weighted Jaccard similarity of two multisets, so
documents whose signatures agree in a whole band of slots become candidates.
Candidates are compared shingle by shingle, and links between texts of
sufficient similarity are joined to classes.

Equal multisets are one node from the start, so copies cost nothing further.
Within a band's bucket every node is first compared with one leader rather than
with all others: the member that meets most others in all its buckets together. In a
group of edited copies that is one with few edits, to which the others are closer
than to each other. That joins most of every class. What is left are buckets that
still hold several classes. Their nodes are compared wherever they share one of
their rarest shingles, as all texts of sufficient similarity do, so no link is lost
and unlike members of a large bucket never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.bloom import filter_bits, key_filters, passes
from retentio.llm.tables import documents, whole_text, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 agree in one of the bands with probability 0.9999.
BANDS, BAND_SLOTS = 24, 5
SLOTS = BANDS * BAND_SLOTS
#: Counters of how often shingles occur. Shingles that share one count as more frequent than they
#: are, which costs comparisons but no links.
COUNTERS = 1 << 18
#: Text hashed at once, in bytes.
CHUNK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, in order, and the number of its text.

    A word is a run of characters other than ASCII white space. Its hash is a
    polynomial of its bytes, summed for all words of all texts at once.
    """
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n".join([*coded, b""]), dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    lengths = np.diff(np.append(starts, starts[0] + len(data)))
    offsets = np.arange(len(data)) - np.repeat(starts - starts[0], lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
        terms = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * powers[offsets], np.uint64(0))
        hashes = mix(np.add.reduceat(terms, starts - starts[0]))
    text_starts = np.cumsum([0] + [len(c) + 1 for c in coded[:-1]])
    return hashes, np.searchsorted(text_starts, starts, side="right") - 1


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of each text as a multiset: hash, number of the text, occurrence (from 0).

    Occurrences of a shingle in a text are neighbours. A text of fewer than five
    words has one shingle, of all its words; a text without words has none.
    """
    words, owner = word_hashes(texts)
    count = len(words)
    hashes, full = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=bool)
    with np.errstate(over="ignore"):
        for i in range(SHINGLE_WORDS):
            same = np.zeros(count, dtype=bool)
            same[:count - i] = owner[i:] == owner[:count - i]
            following = np.zeros(count, dtype=np.uint64)
            following[:count - i] = words[i:]
            hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + np.where(same, following, np.uint64(i + 1))
            full = same
        first = np.ones(count, dtype=bool)
        first[1:] = owner[1:] != owner[:-1]
        short = first & ~full
        hashes, owner = mix(hashes[full | short]), owner[full | short]
        keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys, hashes, owner = keys[order], hashes[order], owner[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    number = np.arange(len(keys))
    return hashes, owner, number - np.maximum.accumulate(np.where(new, number, 0))


def signatures(hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures: one row of ``SLOTS`` integers for each text.

    ``weights`` counts how often a text holds each of its shingles. Every shingle
    has Poisson processes of points in time, one for the weight from 0 to 1 and one
    for each doubling of the weight after that. A point has a weight level, and a
    text sees it if it holds the shingle more often than that. Every point falls
    into a slot, and a slot keeps its earliest point. Points are drawn up to a time
    at which all slots are almost surely filled, later where that is not enough.
    """
    with np.errstate(over="ignore"):
        best = np.full(texts * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
        total = np.bincount(owner, weights=weights, minlength=texts)
        horizon = SLOTS * (math.log(SLOTS) + 6) / np.maximum(total, 1)
        open_texts = total > 0
        while open_texts.any():
            chosen = open_texts[owner]
            level = 0
            while chosen.any():
                low, high = (0, 1) if level == 0 else (1 << (level - 1), 1 << level)
                chosen = chosen & (weights > low)
                seed, text = hashes[chosen] + np.uint64(level * 0x632BE59BD9B4E019 % 2**64), owner[chosen]
                held, time, until = weights[chosen], np.zeros(len(text)), horizon[owner[chosen]]
                while len(seed):
                    seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
                    time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / (high - low)
                    soon = time < until
                    seed, text, held, time, until = seed[soon], text[soon], held[soon], time[soon], until[soon]
                    point = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
                    reached = low + (point >> np.uint64(40)).astype(np.float64) / 2**24 * (high - low) < held
                    slot = text * SLOTS + ((point >> np.uint64(8)) % np.uint64(SLOTS)).astype(np.int64)
                    value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
                        mix(point) >> np.uint64(32))
                    np.minimum.at(best, slot[reached], value[reached])
                level += 1
            open_texts &= (best.reshape(texts, SLOTS) == np.iinfo(np.uint64).max).any(axis=1)
            horizon = horizon * 2
    return (best & np.uint64(0xFFFFFFFF)).reshape(texts, SLOTS)


def chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about ``CHUNK`` characters, with the place of the first."""
    start, held, size = 0, [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield start, held
            start, held, size = start + len(held), [], 0
    if held:
        yield start, held


def contents(hashes: np.ndarray, owner: np.ndarray, occurrence: np.ndarray, texts: int) -> np.ndarray:
    """A number for each text that depends on its multiset of shingles alone."""
    with np.errstate(over="ignore"):
        sums = np.zeros(texts, dtype=np.uint64)
        np.add.at(sums, owner, mix(hashes + occurrence.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
        return mix(sums).view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, node (null for a text without words) and the signature's bands for every row."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                hashes, owner, occurrence = shingles(texts)
                last = np.ones(len(owner), dtype=bool)
                last[:-1] = occurrence[1:] == 0
                slots = signatures(hashes[last], owner[last], occurrence[last] + 1, len(texts))
                with np.errstate(over="ignore"):
                    bands = np.zeros((len(texts), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for i in range(BAND_SLOTS):
                        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + slots[:, i::BAND_SLOTS])
                filled = np.bincount(owner, minlength=len(texts)) > 0
                nodes = pd.Series(contents(hashes, owner, occurrence, len(texts)), dtype="Int64").where(filled)
                ids = batch["doc_id"].iloc[start:start + len(texts)].reset_index(drop=True)
                yield pd.DataFrame({"doc_id": ids, "node": nodes, "bands": list(bands.view(np.int64))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(signed, f"doc_id {id_type}, node long, bands array<long>"))


def shingles_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and shingles (32-bit hashes, occurrences told apart) for the given nodes, and perhaps a few others."""
    wanted, _ = key_filters(nodes.select(F.col("node").alias("key")), filter_bits(nodes.count()))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                hashes, owner, occurrence = shingles(texts)
                node = contents(hashes, owner, occurrence, len(texts))
                found = np.flatnonzero(passes(node, shared.value) & (np.bincount(owner, minlength=len(texts)) > 0))
                keep = np.isin(owner, found)
                with np.errstate(over="ignore"):
                    elements = (mix(hashes[keep] + occurrence[keep].astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
                order = np.lexsort((elements, owner[keep]))
                parts = np.split(elements[order], np.cumsum(np.bincount(owner, minlength=len(texts))[found])[:-1])
                lists = pd.Series([p.view(np.int32) for p in parts[:len(found)]], dtype=object)
                yield pd.DataFrame({"node": node[found], "shingles": lists})

    return (docs.select(whole_text().alias("text")).mapInPandas(listed, "node long, shingles array<int>")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))


def similarity(first: str, second: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists, whose occurrences are told apart."""
    shared = F.size(F.array_intersect(first, second))
    return shared / (F.size(first) + F.size(second) - shared)


def components(links: DataFrame) -> DataFrame:
    """node and class (its smallest node) for the linked nodes in columns node and leader.

    Every node takes the smallest class among its neighbours, then the class of
    its class, until nothing changes.
    """
    both = written(links.select("node", F.col("leader").alias("other"))
                   .union(links.select("leader", "node")).distinct(), "near-links")
    found = written(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("class")), "near-classes")
    while True:
        around = (both.join(found.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("class").alias("near")))
        lower = found.join(around, "node").select("node", "class", F.least("class", "near").alias("near"))
        above = found.select(F.col("node").alias("near"), F.col("class").alias("top"))
        step = written(lower.join(above, "near", "left").select(
            "node", "class", F.least("near", "top").alias("lower")), "near-classes")
        changed = step.filter(F.col("lower") != F.col("class")).limit(1).count()
        found = step.select("node", F.col("lower").alias("class"))
        if not changed:
            return found


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of the texts fall to each of ``COUNTERS`` counters."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for shingles in batch["shingles"]:
                np.add.at(counts, shingles.view(np.uint32) % COUNTERS, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "count": counts[used]})

    rows = (texts.select("shingles").mapInPandas(counted, "counter long, count long")
            .groupBy("counter").agg(F.sum("count").alias("count")).toPandas())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[rows["counter"]] = rows["count"]
    return counts


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """node, class, size, place (from 0) and shingle: the rarest shingles of each text, rarest first.

    A text of n shingles shares at least ``threshold`` * n of them with any text
    that is similar enough, so one of the others and one more are enough to meet it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, rare = [], []
            for shingles in batch["shingles"]:
                elements = shingles.view(np.uint32)
                order = np.lexsort((elements, shared.value[elements % COUNTERS]))
                sizes.append(len(elements))
                rare.append(elements[order[:len(elements) - math.ceil(threshold * len(elements) - 1e-6) + 1]].astype("i8"))
            yield pd.DataFrame({"node": batch["node"], "class": batch["class"], "size": sizes, "rare": rare})

    return (texts.select("node", "class", "shingles")
            .mapInPandas(listed, "node long, class long, size long, rare array<long>")
            .select("node", "class", "size", F.posexplode("rare").alias("place", "shingle")))


def unlinked_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """node and leader: every pair of texts of different classes that may be similar enough.

    The first shingle that two texts share, in order of rarity, bounds how many they
    can share at all. For each shingle only texts outside its largest class look for
    partners, so members of one class do not meet.
    """
    rare = written(rare_shingles(texts, threshold), "near-rare")
    held = rare.groupBy("shingle", "class").agg(F.count("*").alias("texts"))
    largest = written(held.groupBy("shingle").agg(F.max(F.struct("texts", "class")).alias("most"),
                                                  F.count("*").alias("classes"))
                      .filter("classes > 1").select("shingle", F.col("most.class").alias("largest")), "near-largest")
    mixed = written(rare.join(largest, "shingle"), "near-mixed")
    outside = mixed.filter("class != largest").select(
        "shingle", F.col("node").alias("leader"), F.col("class").alias("leader_class"),
        F.col("size").alias("leader_size"), F.col("place").alias("leader_place"))
    needed = (F.col("size") + F.col("leader_size")) * (threshold / (1 + threshold)) - 1e-6
    return (mixed.join(outside, "shingle")
            .filter((F.col("class") != F.col("leader_class"))
                    & ((F.col("class") == F.col("largest")) | (F.col("node") < F.col("leader")))
                    & (F.col("size") - F.col("place") >= needed)
                    & (F.col("leader_size") - F.col("leader_place") >= needed))
            .select("node", "leader").distinct())


def similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs of nodes (node, leader) whose texts are similar enough."""
    return written(
        pairs.join(texts, "node").withColumnRenamed("shingles", "own")
        .join(texts.select(F.col("node").alias("leader"), "shingles"), "leader")
        .filter(similarity("own", "shingles") >= threshold).select("node", "leader"), "near-links")


def link(docs: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """node and class for every node that shares a bucket with another."""
    buckets = signed.filter("node IS NOT NULL").select("node", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = written(buckets.join(written(shared, "near-buckets"), "bucket"), "near-members")
    nodes = written(members.groupBy("node").agg(F.sum("members").alias("met")), "near-nodes")
    crowded = written(members.select("node", "bucket").join(nodes, "node"), "near-crowded")
    texts = written(shingles_of(docs, nodes), "near-shingles")

    def classed(links: DataFrame) -> DataFrame:
        return written(nodes.select("node").join(components(links), "node", "left")
                       .select("node", F.coalesce("class", "node").alias("class")), "near-classes")

    def led(classes: DataFrame) -> DataFrame:
        """Members of the buckets that hold several classes, with class and the bucket's leader."""
        members = crowded.join(classes, "node")
        leaders = (members.groupBy("bucket")
                   .agg(F.max(F.struct("met", "node", "class")).alias("leader"),
                        F.min("class").alias("low"), F.max("class").alias("high"))
                   .filter("low != high").select("bucket", "leader"))
        return members.join(written(leaders, "near-leaders"), "bucket")

    met = led(nodes.select("node", F.col("node").alias("class"))).filter(F.col("class") != F.col("leader.class"))
    links = similar(met.select("node", F.col("leader.node").alias("leader")).distinct(), texts, threshold)
    unsettled = led(classed(links)).select("node", "class").distinct()
    left = written(texts.join(unsettled, "node"), "near-unsettled")
    return classed(links.union(similar(unlinked_pairs(left, threshold), texts, threshold)))


def near_copies(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates that each row belongs to.

    One row per input row: doc_id, class_id (smallest doc_id of the class),
    class_size and kept (whether it is that document). A text without words, null
    included, is alone in its class; null ids come after all others; repeated rows
    are in one class.
    """
    signed = written(sign(docs), "near-signatures")
    known = signed.filter("node IS NOT NULL").select("doc_id", "node")
    classed = written(known.join(link(docs, signed, threshold), "node", "left")
                      .select("doc_id", F.coalesce("class", "node").alias("class")), "near-classed")
    sizes = written(classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")),
                    "near-sizes")
    alone = signed.filter("node IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return classed.join(sizes, "class").select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")).union(alone)


def drop_near_copies(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class, columns unchanged. Ids are taken to be unique."""
    dropped = written(near_copies(docs, threshold).filter(~F.col("kept")).select("doc_id"), "near-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_copies_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: its class of near duplicates, the class's size, and whether it stays."""
    return near_copies(documents(spark, location).select("doc_id", "text"))
