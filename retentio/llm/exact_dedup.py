"""Exact duplicates: documents whose texts agree apart from white space.

Most texts occur once. A Bloom filter over the whole table finds the few that
may repeat, and only their rows are shuffled and grouped; the rest pass
straight through. The filter can err in one direction only: a text that occurs
once may be shuffled in vain, a repeated text never escapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.bloom import filter_bits, key_filters, may_hold
from retentio.llm.tables import SPACES, documents, whole_text, written


def label_copies(docs: DataFrame) -> DataFrame:
    """Say of each row which row of equal text stays.

    Texts are equal when they agree once all spaces, tabs and line ends are
    deleted; null counts as empty. Of equal texts the longest original stays,
    then the one with the smallest doc_id (a null id comes last). The input is
    returned as the struct ``row``, so that its column names are free, with
    text_sha256, keep_id, group_size and kept. Rows that repeat an id and length
    within a group are equally good and are all marked kept.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.sha2(F.translate(whole_text(), SPACES, ""), 256).alias("text_sha256"),
        F.char_length(whole_text()).alias("points"),
    ).withColumn("key", F.xxhash64("text_sha256"))
    _, repeated = key_filters(keyed, filter_bits(docs.count()))
    checked = keyed.withColumn("may_repeat", may_hold(docs, repeated, "key"))
    doc_id = F.col("row.doc_id")
    alone = checked.filter(~F.col("may_repeat")).select(
        "row", "text_sha256", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    again = written(checked.filter("may_repeat").select("row", "text_sha256", "points"), "repeated")
    best = F.min(F.struct((-F.col("points")).alias("shortness"), doc_id.isNull().alias("no_id"),
                          doc_id.alias("doc_id"))).alias("best")
    # Written, so that the join below can split the rows of a text with very many copies.
    groups = written(again.groupBy("text_sha256").agg(best, F.count("*").alias("group_size")), "copies")
    grouped = again.join(groups, "text_sha256").select(
        "row", "text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size",
        (doc_id.eqNullSafe(F.col("best.doc_id")) & (F.col("points") == -F.col("best.shortness"))).alias("kept"))
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their copies: one row of each text, columns unchanged."""
    labelled = label_copies(docs).filter("kept")
    alone = labelled.filter("group_size = 1").select("row.*")
    return alone.unionByName(labelled.filter("group_size > 1").dropDuplicates(["text_sha256"]).select("row.*"))


def copies_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: its text's hash, how many documents share it, and which one stays."""
    docs = documents(spark, location).select("doc_id", "text")
    return label_copies(docs).select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept",
                                     "text_sha256")


#: The same result stated in one grouping of all rows, to check against.
COPIES_OF_DOCUMENTS_SQL = r"""
WITH hashed AS (
  SELECT doc_id, coalesce(length(text), 0) AS points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM hashed
WINDOW best AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id)
"""
