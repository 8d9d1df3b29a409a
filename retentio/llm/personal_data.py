"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in the usual form. A linear-chain conditional
random field over the shapes of words finds what is written otherwise, such as a
phone number without its plus sign or an address with its at sign spelled out. It
is trained on a small labelled table when the job starts and decodes every line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.spans import SPANS, Span, as_text, in_order, of_kinds
from retentio.llm.tables import documents, whole_text

KINDS = ("email", "ip", "card", "phone")
#: The field's own findings carry these kinds.
GUESSED = {kind: f"{kind}_like" for kind in KINDS}

#: An address's name is every name character back from the at sign.
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

#: Made-up examples. Braces hold personal data with its kind; each # stands for any digit.
EXAMPLES = (
    "call {phone:(0##) ### ####} after six", "my phone is {phone:0## ### ## ##}", "tel. {phone:0###-######}",
    "phone: {phone:(###) ###-####}", "reach us on {phone:###-###-####} today", "mobile {phone:07### ######}",
    "fax {phone:00## ### #######} or post", "ring {phone:0#### / ######} please", "Tel {phone:### ### ####}",
    "paid with card {card:#### #### #### ####} yesterday", "card number {card:################} expires soon",
    "charge {card:####-####-####-####} again", "visa {card:################}", "the card {card:#### ###### #####} was used",
    "and then {card:################} came in", "note {card:################} here",
    "write to {email:jo.lee(at)mail.example}", "mail {email:info[at]example.org} now", "ask {email:sam#@localhost} first",
    "contact {email:ann@intranet} for help", "send it to {email:kim##@server} today", "{email:office(at)example.net}",
    "logged in from {ip:10.#.##.###:8080} at night", "host {ip:192.168.#.##/24} is down", "ping {ip:172.16.##.#:22} twice",
    "from {ip:##.##.##.###:443} again", "server {ip:10.##.#.#/16}",
    "in 19## there were ### people", "it cost #,### euros and ## cents", "version #.#.# is out", "on ##.##.20## we met",
    "born in 20## or 19##", "room ###, floor #", "page ## of ###", "## percent of ### votes", "order ######## shipped",
    "from ##:## to ##:##", "20##-##-## was a day", "chapter # and chapter ##", "about #### words", "licence version #.#",
    "a total of ### ### inhabitants", "see @someone for more", "item ####-## in stock", "scores of # : # and # : #",
    "the code is ######", "in 19## and 20## alike", "isbn ###-#-####-####-#", "id ##########", "width ###px and height ##px",
    "Then it rained. Nobody came. Nobody. Nobody. Gone, all gone.", "He left; she stayed, and so on. Why? Because!",
    "well,$$$ then%%% the&&& old*** mill,$$$ was### sold.%%% Then,&&& nothing*** more,###", "stars*** and%%% more$$$ signs&&& here###",
    "Là-bas, où était-il ? Été. Été. Là. À la mer.", "Über Öl. Nein. Doch. Größe, Maß, und Straße.", "¿Qué? Mañana, señor. Así. Así.",
    "write to me, mail it, ask them first", "contact us for help", "send it to them today", "call me or ring at six", "her phone is new",
    "the host is down, from home at night", "a card came in", "look (at) this, a[i] or f(x) and/or e.g. (that)", "see www.example.org or read.me",
    "HELLO!! GO ON!! YOU!! ALL OF YOU!! NOW!! ÉTÉ!! ÜBEN!!", "NO. NEVER, SHE SAID.", "plain words with no number at all", "Version #.# Build ####", "section #.#.#.# applies", "sum ####.##",
)
#: Times that each example is filled with other digits.
FILLINGS = 6
MARKED = re.compile(r"\{(\w+):([^}]*)\}")
WORD = re.compile(r"\S+")
SMALL, CAPITAL, DIGIT = re.compile(r"[a-zà-ÿ]+"), re.compile(r"[A-ZÀ-Þ]+"), re.compile(r"[0-9]")
NINES, NO_LETTER = re.compile(r"9+"), re.compile(r"[\W\d_]+")
LABELS = ("", *KINDS)
#: Words decoded at once, or those of one line if it has more.
WORDS_AT_ONCE = 200_000


class Field(NamedTuple):
    """A trained field: the number of each feature, label weights by side and feature, and label transitions.

    The sides are the word itself, the word before and the word after. Features
    not seen in training share number 0, which weighs nothing.
    """

    numbers: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def shape_features(word: str) -> tuple[str, str, str, str]:
    """What the field knows of a word: its shape, the same with digits run together, its digits and its letters."""
    core = word.rstrip(".,;:!?")
    if core.isascii() and core.isalpha() and (core.islower() or core.istitle()):
        # Most words; what follows gives the same for them, only slower.
        shape = ("a" if core.islower() else "A" if len(core) == 1 else "Aa") + word[len(core):]
        return shape[:24], shape[:24], "digits 0", f"word {core[:12].lower()}"
    shape = SMALL.sub("a", CAPITAL.sub("A", DIGIT.sub("9", word)))
    letters = NO_LETTER.sub("", word.lower())
    return shape[:24], NINES.sub("9", shape)[:24], f"digits {min(shape.count('9'), 20)}", f"word {letters[:12]}"


def known_features(words: Iterable[str], numbers: dict[str, int]) -> np.ndarray:
    """One row of feature numbers for each word."""
    known = [numbers.get(f, 0) for word in words for f in shape_features(word)]
    return np.array(known, dtype=np.int64).reshape(-1, 4)


def example_lines() -> Iterator[tuple[list[str], list[int]]]:
    """The examples with their digits filled in: words and label numbers."""
    rng = np.random.default_rng(7)
    for text in EXAMPLES * FILLINGS:
        text = re.sub("#", lambda _: str(rng.integers(10)), text)
        words, labels, at = [], [], 0
        for mark in [*MARKED.finditer(text), None]:
            before = text[at:mark.start() if mark else None].split()
            words += before
            labels += [0] * len(before)
            if mark:
                inside = mark[2].split()
                words += inside
                labels += [LABELS.index(mark[1])] * len(inside)
                at = mark.end()
        yield words, labels


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_field(steps: int = 150, rate: float = 0.3, ridge: float = 0.01) -> Field:
    """The field that makes the examples' labels likeliest.

    Gradients are expected minus observed counts, from the forward-backward
    recursion over all examples at once; lines are padded to one length.
    """
    lines = list(example_lines())
    n, longest, k = len(lines), max(len(w) for w, _ in lines), len(LABELS)
    used = np.array([len(w) for w, _ in lines])
    seen = dict.fromkeys(f for words, _ in lines for word in ["", *words] for f in shape_features(word))
    numbers = {feature: i for i, feature in enumerate(seen, 1)}
    size = len(numbers) + 1
    features = np.zeros((n, longest, 12), dtype=np.int64)
    truth = np.zeros((n, longest), dtype=np.int64)
    for i, (words, labels) in enumerate(lines):
        known = known_features(["", *words, ""], numbers)
        features[i, :len(words)] = np.concatenate([known[1:-1], known[:-2] + size, known[2:] + 2 * size], axis=1)
        truth[i, :len(words)] = labels
    real = np.arange(longest) < used[:, None]
    weights, moves = np.zeros((3 * size, k)), np.zeros((k, k))
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    observed = np.eye(k)[truth] * real[..., None]
    for _ in range(steps):
        scores = weights[features].sum(axis=2) * real[..., None]
        forward, backward = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = log_sum(forward[:, -1], 1)[:, None]
        expected = np.exp(forward + backward - total[..., None]) * real[..., None]
        gradient = ridge * weights
        np.add.at(gradient, features, (expected - observed)[:, :, None, :])
        pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None, None])
        steady = observed[:, :-1, :, None] * observed[:, 1:, None, :]
        move_gradient = ((pairs - steady) * real[:, 1:, None, None]).sum(axis=(0, 1)) + ridge * moves
        squares += gradient ** 2
        move_squares += move_gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
        moves -= rate * move_gradient / np.sqrt(move_squares)
    weights = weights.reshape(3, size, k)
    weights[:, 0] = 0
    return Field(numbers, weights, moves)


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels of many lines laid end to end; all lines advance a word at a time."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    ranked = lengths[order]
    came_from = np.zeros(scores.shape, dtype=np.int8)
    best = scores[starts].copy()
    for t in range(1, int(ranked[0])):
        alive = int(np.searchsorted(-ranked, -t, side="left"))
        through = best[:alive, :, None] + moves
        came_from[starts[:alive] + t] = through.argmax(axis=1)
        best[:alive] = through.max(axis=1) + scores[starts[:alive] + t]
    labels = np.zeros(len(scores), dtype=np.int8)
    labels[starts + ranked - 1] = best.argmax(axis=1)
    for t in range(int(ranked[0]) - 1, 0, -1):
        at = starts[:int(np.searchsorted(-ranked, -t, side="left"))] + t
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in NAME:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Everything in the usual form, leftmost first and without overlap within a kind."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def word_scores(lines: list[list[str]], field: Field) -> np.ndarray:
    """Label scores of every word of the lines, which are laid end to end."""
    words = [""]
    for line in lines:
        words += line
        words.append("")
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    # A word adds to its own scores and to those of the words after and before it.
    parts = field.weights[:, known_features(number, field.numbers)].sum(axis=2)
    at = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    scores = parts[0, at[1:-1]] + parts[1, at[:-2]] + parts[2, at[2:]]
    return scores[at[1:-1] != number[""]]


def guessed_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """What the field labels in each text: runs of words with one label within a line."""
    found: list[list[Span]] = [[] for _ in texts]
    places, lines, size = [], [], 0

    def decode() -> None:
        lengths = np.array([len(words) for words in lines])
        labels = viterbi(word_scores(lines, field), lengths, field.moves)
        starts = np.cumsum(lengths) - lengths
        for i in np.flatnonzero(np.add.reduceat(labels != 0, starts, dtype=np.int64)):
            (number, at, line), before = places[i], 0
            for m, label in zip(WORD.finditer(line), labels[starts[i]:starts[i] + lengths[i]].tolist(), strict=True):
                if label and label == before:
                    found[number][-1] = (*found[number][-1][:2], at + m.end())
                elif label:
                    found[number].append((GUESSED[LABELS[label]], at + m.start(), at + m.end()))
                before = label

    for number, text in enumerate(texts):
        at = 0
        for line in text.split("\n"):
            words = line.split()
            if words:
                places.append((number, at, line))
                lines.append(words)
                size += len(words)
            at += len(line) + 1
            if size >= WORDS_AT_ONCE:
                decode()
                places, lines, size = [], [], 0
    if lines:
        decode()
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of the personal data in each whole text.

    Spans are kind, start and end in code points, ordered by start. What the
    field finds is added, as ``email_like`` and so on, where no pattern has
    found anything. Null and empty texts have no spans; rows are treated one by
    one, so repeated rows repeat.
    """
    field = docs.sparkSession.sparkContext.broadcast(train_field())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for at in range(0, len(batch), 500):
                texts = batch["text"][at:at + 500].tolist()
                for text, guessed in zip(texts, guessed_spans(texts, field.value), strict=True):
                    sure = pattern_spans(text)
                    more = [g for g in guessed if all(g[2] <= s[1] or g[1] >= s[2] for s in sure)]
                    spans.append([dict(zip(("kind", "start", "end"), s, strict=True))
                                  for s in in_order(sure + more, KINDS)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(scan, f"doc_id {id_type}, spans {SPANS}"))


def personal_data_in_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: how much personal data of each kind it holds, and where."""
    found = find_personal_data(documents(spark, location))
    counts = [F.size(of_kinds("spans", [kind])).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text(of_kinds("spans", KINDS)), 256).alias("base_sha256"),
                        as_text("spans").alias("spans"))
