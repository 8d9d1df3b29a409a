"""Nearest neighbours by inner product, through binary codes with several indexes.

Vectors are turned into 128-bit codes by rotations that are learned so that signs
lose little (iterative quantisation). A code is cut into bytes, and each byte
position has an index of its own. If two codes differ in at most r bits, they
differ in at most r/16 bits in one of the 16 bytes, so looking up all near values
of every byte finds every code within the radius. Those are ranked by the inner
product of the original vectors.

Queries and vectors are dealt into blocks, each pair of blocks is searched in one
task, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: One vector in so many, by id, is a query.
QUERY_STEP = 20
CODE_BITS = 128
#: Vectors that the codes are learned from, at most.
SAMPLE = 10_000
#: Share of the sample's true neighbours that lie within the search radius.
COVERED = 0.97
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024

BIT_COUNT = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has only finite components, not all of them zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite
                          & F.exists(column, lambda x: x != 0))


class Codes:
    """Binary codes learned from a sample of vectors.

    A vector gets one more component that brings all to the longest one's length.
    Then the nearest by angle are those with the largest inner product.
    """

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 0):
        self.longest = longest
        rng = np.random.default_rng(seed)
        whole = self.extended(sample)
        self.mean = whole.mean(axis=0)
        spread, axes = np.linalg.eigh(np.cov((whole - self.mean).T) + 1e-12 * np.eye(whole.shape[1]))
        kept = np.argsort(-spread)[:CODE_BITS]
        kept = kept[spread[kept] > 1e-6 * spread.max()]
        centred = (whole - self.mean) @ axes[:, kept]
        rotations = []
        for _ in range(-(-CODE_BITS // len(kept))):
            rotation = np.linalg.qr(rng.standard_normal((len(kept), len(kept))))[0]
            for _ in range(30):
                left, _, right = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
                rotation = (left @ right).T
            rotations.append(rotation)
        self.projection = (axes[:, kept] @ np.concatenate(rotations, axis=1))[:, :CODE_BITS]
        self.radius = self.covering_radius(sample)

    def extended(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        missing = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, missing])

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of 16 bytes for each vector."""
        return np.packbits((self.extended(vectors, query) - self.mean) @ self.projection > 0, axis=1)

    def covering_radius(self, sample: np.ndarray) -> int:
        """Bits by which most of the sample's true neighbours differ from a query."""
        queries = sample[:200]
        products = queries @ sample.T
        np.fill_diagonal(products, -np.inf)
        nearest = np.argsort(-products, axis=1)[:, :NEIGHBOURS]
        apart = np.bitwise_count(self.of(queries, query=True)[:, None] ^ self.of(sample)[nearest]).sum(axis=2)
        return int(np.quantile(apart, COVERED))


class MultiIndex:
    """For each byte of the codes, the rows that hold each value there."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        self.starts = np.stack([np.searchsorted(codes[r, i], np.arange(257)) for i, r in enumerate(self.rows)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        each, extra = divmod(radius, len(code))
        for i, value in enumerate(code):
            # Beyond the first `extra` + 1 bytes, one bit less is enough.
            for near in np.flatnonzero(BIT_COUNT[value] <= (each if i <= extra else each - 1)):
                found[self.rows[i, self.starts[i, near]:self.starts[i, near + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]

    def nearest(self, query: np.ndarray, code: np.ndarray, vectors: np.ndarray, radius: int,
                wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``wanted`` rows within the radius, which grows until there are as many."""
        rows = self.within(code, radius)
        while len(rows) < min(wanted, len(vectors)):
            radius += len(code)
            rows = self.within(code, radius)
        scores = np.einsum("ij,j->i", vectors[rows], query)
        best = np.argsort(-scores, kind="stable")
        # Rows that tie with the last one wanted stay for the merge.
        best = best[scores[best] >= scores[best[min(wanted, len(best)) - 1]]]
        return rows[best], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, column: str = "embedding",
                       count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors with the largest inner product that the search finds for each query.

    Both tables have vec_id and ``column``. Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id; a query's own row is left out,
    and all others are returned if there are fewer than ``count``. Vectors that
    are null, zero or not finite throughout take no part, nor does a null vec_id.
    Vectors must have one length.
    """
    spark = vectors.sparkSession
    known = usable(vectors.select("vec_id", F.col(column).cast("array<double>").alias("vector")), "vector")
    asked = usable(queries.select("vec_id", F.col(column).cast("array<double>").alias("vector")), "vector")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"query_id {id_type}, vec_id {id_type}, score double"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    facts = known.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    asked_count = asked.count()
    if not facts["n"] or not asked_count:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).toPandas()["vector"]
    codes = spark.sparkContext.broadcast(Codes(np.stack(sample), facts["longest"]))

    # Of equal vectors only the smallest ids can be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = known.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= count + 1)
    vector_blocks, query_blocks = -(-facts["n"] // VECTOR_BLOCK), -(-asked_count // QUERY_BLOCK)

    def block(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def search(table: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if table.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
                {"query_id": "int64", "vec_id": "int64"})
        rows, query_rows = np.stack(table["vector"]), np.stack(wanted["vector"])
        index, ids = MultiIndex(codes.value.of(rows)), table["vec_id"].to_numpy()
        out = []
        query_codes = codes.value.of(query_rows, query=True)
        for query_id, query, code in zip(wanted["vec_id"], query_rows, query_codes, strict=True):
            found, scores = index.nearest(query, code, rows, codes.value.radius, count + 1)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found], "score": scores}))
        return pd.concat(out)

    left = distinct.withColumn("a", block(vector_blocks)).withColumn("b", every(query_blocks))
    right = asked.withColumn("b", block(query_blocks)).withColumn("a", every(vector_blocks))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(search, schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.filter("query_id != vec_id").withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{location.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
