"""From raw documents to packed training sequences.

Each stage takes (spark, docs, location), works on all documents that the one
before it kept, and is written before the next begins, so a lost executor costs
no more than the current stage. ``location`` is the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from retentio.llm.tables import documents, written


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from the labels, does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{location.rstrip('/')}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group that shares most of its shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents as often, and as much of them, as their source's weight asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every piece of the mix with its ids and its place in a training sequence."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents under ``location``."""
    docs = documents(spark, location)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, location), f"stage-{name}")
    return docs
