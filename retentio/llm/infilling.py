"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut into units, a word with the white space before it each, at two
places drawn from a hash of its id. Its three parts are then put into another
order, with a mark before each. Only the matching of units needs Python: one
match of the repeated unit keeps the end of every repetition, which gives the
number of units and both cuts at once. The rest are column functions.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.tables import documents, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The repeated unit. Possessive, as no text needs a second try.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
WORD = regex.compile(r"[^\x20\x09-\x0D]++")
#: The library takes some 270 bytes a repetition, so longer texts are matched in
#: sections of this many characters. A section ends with a word, as units do.
SECTION = 500_000


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends."""
    ends, start = [], 0
    while start < len(text):
        last = WORD.search(text, start + SECTION)
        stop = last.end() if last else len(text)
        ends += UNITS.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def cut_places(text: Column, one: Column, other: Column) -> Column:
    """The number of units, and the two places where drawn numbers cut a text.

    Each draw falls on one of the ends of the units or on the text's start. The
    struct holds ``n``, and ``first`` and ``second`` in code points.
    """

    @F.pandas_udf("n long, first long, second long")
    def places(texts: pd.Series, ones: pd.Series, others: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *draws in zip(texts, ones, others, strict=True):
            ends = [0, *unit_ends(text)]
            first, second = sorted(draw % len(ends) for draw in draws)
            rows.append((len(ends) - 1, ends[first], ends[second]))
        return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")

    return places(text, one, other)


def rearrange(docs: DataFrame, seed: int = 42, rearranged: int = 50, suffix_first: int = 80) -> DataFrame:
    """Put ``rearranged`` % of the documents into fill-in-the-middle order.

    Of these, ``suffix_first`` % begin with the suffix (form ``spm``), the rest
    with the prefix (``psm``). The others stay as they are (``plain``), as do
    empty texts and those that hold one of the marks already. The draws depend
    on the seed and doc_id alone: rows that repeat an id are cut alike, and a
    null id counts as empty text.

    Returns the input as the struct ``row``, so that its column names are free,
    with n (units), form, prefix_chars and middle_chars (null if plain) and
    output. A null text is treated as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.struct("*").alias("row"), whole_text().alias("text"), digest.alias("digest"))

    def draw(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number - 7, 8), 16, 10).cast("long")

    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draw(3) % 100 >= rearranged), "plain")
            .when(draw(4) % 100 < suffix_first, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.char_length(text)))
    return (drawn.withColumn("cut", cut_places(text, draw(1), draw(2))).withColumn("form", form)
            .select("row", F.col("cut.n").alias("n"), "form",
                    F.when(F.col("form") != "plain", first).alias("prefix_chars"),
                    F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
                    F.when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
                    .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
                    .otherwise(text).alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form.

    Each mark stands in a rearranged text exactly once.
    """

    def after(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "spm", F.concat(after(PREFIX, MIDDLE), middle, after(SUFFIX, PREFIX)))
            .when(form == "psm", F.concat(after(PREFIX, SUFFIX), middle, after(SUFFIX, MIDDLE)))
            .otherwise(output))


def infilling_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: how it was cut and reordered, and hashes of the result and of the text restored from it."""
    docs = documents(spark, location).select("doc_id", "text")
    return rearrange(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
