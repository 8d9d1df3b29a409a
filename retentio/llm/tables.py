"""Reading the text tables and cutting lineage between steps."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.session import work_dir

#: The characters that separate words wherever a word is "a run without white space".
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, location: str) -> DataFrame:
    """The documents under ``location``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that every executor can read, whatever
    happens to the executors that computed them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vocabulary_file(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def running_total(df: DataFrame, keys: list[str], order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of equal ``keys`` that come earlier.

    Rows come in an arbitrary but repeatable order. A key that holds much of the
    table is summed in buckets, and the buckets' totals then give where each
    starts, so no task sees all rows of one key. The number of buckets follows
    the session's shuffle partitions.
    """
    buckets = max(64, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))).withColumn("_amount", amount)
    totals = df.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_total"))
    starts = totals.withColumn(
        "_before", F.sum("_total").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_total"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(starts.drop("_total"), [*keys, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_bucket", "_amount", "_within", "_before"))
