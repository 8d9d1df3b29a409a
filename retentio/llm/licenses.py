"""License notices in texts.

Short phrases are looked up word for word. Longer notices are found by an exact
set-similarity join: every block of a text is matched with every notice of which
it holds at least a given share of the words. Words are ordered by how often
they occur in all texts, rarest first, so that a block that lacks a notice's few
rarest words is passed over, and blocks too short or matched too late in that
order are dropped before words are compared. As licenses can differ in a single
word, a notice that names its license is found only where that name stands.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.tables import documents, whole_text

#: A word, once A-Z are lower-cased: digits, a-z and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Public notices, as their licenses ask for them to be written, and the label of each.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
}
#: Names of licenses and the label of each. The longest name that stands at a place counts.
NAMES = {
    "apache license": "apache-2.0", "apache license version 1": "apache-1", "apache license 1": "apache-1",
    "mit": "mit", "gnu general public license": "gpl", "mozilla public license": "mpl-2.0",
    "creative commons attribution": "cc-by", "cc by": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa", "cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc", "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa", "cc by nc sa": "cc-by-nc-sa",
    "creative commons attribution noderivatives": "cc-by-nd", "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd", "cc by nc nd": "cc-by-nc-nd",
}
#: Share of a notice's words that a block must hold.
CONTAINMENT = 0.8
#: Texts are cut into blocks, each half over the one before, so that any notice of up
#: to half a block lies whole in one. Blocks have so many words, or twice, four times
#: and so on as many for longer notices.
BLOCK = 48
PLACES = "array<struct<label: string, exact: boolean, first: long, last: long, score: double>>"


def words_of(text: str) -> list[str]:
    """The words of ``text``; only A-Z are lower-cased."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def phrase_places(words: list[str], phrases: dict[str, str]) -> Iterator[tuple[str, bool, int, int, float]]:
    """Every place where the words of a phrase stand one after another."""
    for phrase, label in phrases.items():
        wanted = phrase.split()
        at = -1
        for _ in range(words.count(wanted[0])):
            at = words.index(wanted[0], at + 1)
            if words[at:at + len(wanted)] == wanted:
                yield label, True, at, at + len(wanted) - 1, 1.0


def name_places(words: list[str], names: dict[str, str]) -> dict[str, list[int]]:
    """Where each license is named: the first words of the places, by label, in order."""
    longest: dict[int, tuple[int, str]] = {}
    for label, _, first, last, _ in phrase_places(words, names):
        longest[first] = max(longest.get(first, (0, "")), (last, label))
    found = defaultdict(list)
    for first in sorted(longest):
        found[longest[first][1]].append(first)
    return found


def by_block(notices: dict[str, str]) -> dict[int, dict[str, str]]:
    """The notices by the length of block that they need."""
    groups = defaultdict(dict)
    for notice, label in notices.items():
        block = BLOCK
        while block < 2 * len(words_of(notice)):
            block *= 2
        groups[block][notice] = label
    return groups


class NoticeIndex:
    """Notices as sets of words, indexed by their rarest words."""

    def __init__(self, notices: dict[str, str], names: dict[str, str], frequency: dict[str, int],
                 containment: float, block: int):
        self.block = block
        self.rank: dict[str, int] = {}
        vocabulary = {w for notice in notices for w in words_of(notice)}
        for word in sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)):
            self.rank[word] = len(self.rank)
        self.notices, self.by_word = [], defaultdict(list)
        for notice, label in notices.items():
            ordered = sorted(set(words_of(notice)), key=self.rank.__getitem__)
            least = math.ceil(containment * len(ordered) - 1e-9)
            # A block that holds `least` of the words holds one of the first few.
            for position, word in enumerate(ordered[:len(ordered) - least + 1]):
                self.by_word[word].append((len(self.notices), position))
            self.notices.append((label, label in name_places(words_of(notice), names), ordered, least))
        self.rarest = frozenset(self.by_word)

    def places(self, words: list[str], named: dict[str, list[int]]) -> Iterator[tuple[str, bool, int, int, float]]:
        """Blocks of ``words`` that hold enough of a notice, and its name if it has one.

        Those of one label are merged where they overlap. ``named`` holds the places of names.
        """
        if self.rarest.isdisjoint(words):
            return
        latest: dict[str, tuple[str, bool, int, int, float]] = {}
        step = self.block // 2
        starts = {max(0, half) * step for at, word in enumerate(words) if word in self.rarest
                  for half in (at // step - 1, at // step)}
        for start in sorted(starts):
            block = words[start:start + self.block]
            held = sorted(self.rank.keys() & set(block), key=self.rank.__getitem__)
            tried = set()
            for i, word in enumerate(held):
                for number, position in self.by_word.get(word, ()):
                    label, has_name, ordered, least = self.notices[number]
                    possible = min(len(ordered) - position, len(held) - i)
                    if number in tried or len(block) < least or possible < least:
                        continue
                    tried.add(number)
                    shared = len(set(ordered).intersection(held))
                    score = shared / len(ordered)
                    if shared < least or has_name and not any_within(named.get(label, []), start, start + len(block)):
                        continue
                    first, last = start, start + len(block) - 1
                    if label in latest:
                        before = latest[label]
                        if before[3] >= start:
                            first, score = before[2], max(score, before[4])
                        else:
                            yield before
                    latest[label] = (label, False, first, last, score)
        yield from latest.values()


def any_within(places: list[int], start: int, end: int) -> bool:
    """Whether one of the ordered ``places`` lies from ``start`` to ``end`` (exclusive)."""
    at = bisect_left(places, start)
    return at < len(places) and places[at] < end


def word_frequency(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """In how many texts each word of ``vocabulary`` occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame(found.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    counted = docs.select(whole_text().alias("text")).mapInPandas(count, "word string, n long")
    return {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES,
                  names: dict[str, str] = NAMES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, n_words and the places where each whole text names a license.

    A place has a label, the numbers of its first and last word (from 0), a score
    (the share of the notice's words found) and ``exact``, true for phrases. Null
    and empty texts have no words; rows are treated one by one, so repeated rows
    repeat. ``notices`` may be whole license texts.
    """
    vocabulary = {w for notice in notices for w in words_of(notice)}
    frequency = word_frequency(docs, vocabulary)
    indexes = [NoticeIndex(group, names, frequency, containment, block) for block, group in by_block(notices).items()]
    fields = ("label", "exact", "first", "last", "score")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = words_of(text)
                named = name_places(words, names)
                places = [*phrase_places(words, phrases), *(p for index in indexes for p in index.places(words, named))]
                rows.append((doc_id, len(words), [dict(zip(fields, p, strict=True)) for p in places]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "places"]).astype({"doc_id": batch["doc_id"].dtype})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(search, f"doc_id {id_type}, n_words long, places {PLACES}"))


def licenses_in_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: the licenses that it names, where phrases stand, and how sure that is."""
    found = find_licenses(documents(spark, location))
    exact = F.filter("places", lambda p: p["exact"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    firsts = F.transform(exact, lambda p: p["first"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))
