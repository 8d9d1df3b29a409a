"""Toxicity scores from a weighted lexicon.

Texts and terms are folded to a common spelling (look-alike letters, digits
standing for letters), one pass of an Aho-Corasick automaton finds all terms,
and the weight found is set against the length of the text. Weights come from
labelled documents: a term weighs as much as it tells toxic from clean ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.tables import documents, id_remainder, whole_text, written

#: Labelled documents that the lexicon is learned from, at most.
EXAMPLES = 20_000
#: Terms in the lexicon, at most, and toxic examples that a learned term must occur in.
TERMS, LEAST_EXAMPLES = 500, 3
#: Examples whose terms one worker holds at a time.
COUNTED_AT_ONCE = 200
#: Of every five documents, by id, one is held out of learning.
FOLDS = 5
#: Insults that count even where no example has them, with this weight.
KNOWN_TERMS = ("bastard", "dumbass", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scumbag",
               "stupid", "worthless")
KNOWN_WEIGHT = 3.0
#: Phrases in which a term is harmless.
EXCEPTIONS = ("class clown", "clown fish", "pathetic fallacy", "rodeo clown", "sore loser", "trash bag",
              "trash bin", "trash can")

#: Digits and signs that stand for letters inside a word.
SIGNS = str.maketrans("013457@$!|", "oieastasii")
#: Cyrillic and Greek letters that look like Latin ones; i and l become one letter, as 1 stands for both.
LOOK_ALIKES = str.maketrans("авеікмнорстухѕјαβεικνορτυχl", "abeikmhopctyxsjabeikvoptuxi")
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
#: A word with a digit or sign, matched from its start only, so that long words take linear time.
SIGNED_WORD = re.compile(r"(?<![\w@$!|])[^\W\d]*+[\d@$!|][\w@$!|]*")
BETWEEN_WORDS = re.compile(r"[\W\d_]+")
LETTER = re.compile(r"[^\W\d_]")


def _unsigned(match: re.Match) -> str:
    word = match[0].rstrip("@$!|")
    return word.translate(SIGNS) + " " if LETTER.search(word) else " "


def fold(text: str) -> str:
    """The words of ``text`` in folded spelling, with one space before, between and after."""
    if not text.isascii():
        text = INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
    text = SIGNED_WORD.sub(_unsigned, text.lower())
    return f" {BETWEEN_WORDS.sub(' ', text).strip()} ".translate(LOOK_ALIKES)


def terms_of(folded: str) -> set[str]:
    """Candidate terms: whole words, and beginnings of four to six letters, as words inflect."""
    words = set(folded.split())
    return ({f" {w} " for w in words if len(w) > 2}
            | {f" {w[:n]}" for w in words for n in (4, 5, 6) if len(w) >= n})


class Lexicon:
    """Terms with weights, ready to be matched."""

    def __init__(self, weights: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in EXCEPTIONS:
            folded = fold(phrase)
            self.automaton.add_word(folded, (len(folded), None))
        self.automaton.make_automaton()

    def measure(self, text: str) -> tuple[float, int]:
        """Weight of all terms in ``text`` outside exceptions, and its number of words."""
        folded = fold(text)
        best: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                best[start] = max(best.get(start, 0.0), weight)
        found = sum(weight for start, weight in best.items()
                    if not any(a <= start < b for a, b in harmless))
        return found, folded.count(" ") - 1


def features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the score is a function of: a constant, the weight found, and that weight by length."""
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / (words + 20))], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton steps."""
    at = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - y) + penalty @ at
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        at -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return at


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[dict[str, float], np.ndarray]:
    """Lexicon weights and score coefficients from at most ``examples`` labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1; null is no label). Documents are
    chosen by a hash of their id, none of them from the held-out fold. Without
    toxic or without clean examples the known terms and fixed coefficients are used.
    """
    chosen = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                            & (id_remainder(FOLDS) != 0))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    texts = written(docs.select("doc_id", whole_text().alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-examples")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_AT_ONCE):
                part = batch.iloc[start:start + COUNTED_AT_ONCE]
                found: dict[int, Counter] = {0: Counter(), 1: Counter()}
                for text, toxic in zip(part["text"], part["toxic"], strict=True):
                    found[int(toxic == 1)].update(terms_of(fold(text)) | {""})
                rows = [(term, n * label, n * (1 - label)) for label in (0, 1) for term, n in found[label].items()]
                yield pd.DataFrame(rows, columns=["term", "toxic", "clean"])

    counted = (texts.mapInPandas(count, "term string, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = texts.agg(F.coalesce(F.sum(F.expr("int(toxic = 1)")), F.lit(0)).alias("toxic"),
                      F.count("*").alias("n")).first()
    weights = {fold(term): KNOWN_WEIGHT for term in KNOWN_TERMS}
    toxic, clean = total["toxic"], total["n"] - total["toxic"]
    if not toxic or not clean:
        return weights, np.array([-4.0, 1.0, 1.0])
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit(clean / toxic))
    best = (counted.filter((F.col("toxic") >= LEAST_EXAMPLES) & (F.col("term") != ""))
            .withColumn("odds", odds).filter("odds > 2")
            .orderBy(F.desc("odds"), F.length("term"), "term").limit(TERMS).collect())
    weights |= {row["term"]: row["odds"] for row in best}
    measured = texts.select(measure_of(docs.sparkSession, weights).alias("m"), "toxic").collect()
    x = features(np.array([r["m"]["weight"] for r in measured]), np.array([r["m"]["words"] for r in measured]))
    return weights, fit_logistic(x, np.array([float(r["toxic"] == 1) for r in measured]))


def measure_of(spark: SparkSession, weights: dict[str, float]) -> Column:
    """The weight and number of words of column ``text``."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("weight double, words long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(shared.value)
        for texts in batches:
            yield pd.DataFrame([lexicon.measure(t) for t in texts], columns=["weight", "words"])

    return measure(whole_text())


def toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of column ``text`` (null: empty), from 0 to 1, after learning from ``docs`` and ``labels``.

    A text without words scores as one without terms. Rows are scored one by one,
    so that nulls in other columns, repeated rows and an empty table need no care.
    """
    weights, coefficients = learn(docs, labels)
    found = measure_of(docs.sparkSession, weights)
    a, b, c = (F.lit(float(v)) for v in coefficients)
    weight, words = found.getField("weight"), found.getField("words")
    return 1 / (1 + F.exp(-(a + b * F.log1p(weight) + c * F.log1p(100 * weight / (words + 20)))))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    return docs.filter(toxicity(docs, labels) < threshold)


def toxicity_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity, and whether it was held out of learning."""
    docs = documents(spark, location).select("doc_id", "text")
    labels = spark.read.parquet(f"{location.rstrip('/')}/labels.parquet")
    score = toxicity(docs, labels)
    return (docs.select("doc_id", (id_remainder(FOLDS) == 0).alias("held_out"), whole_text().alias("text"))
            .select("doc_id", "held_out", score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
