"""Credentials in texts, also behind layers of encoding.

Each text goes on a worklist. Whatever in it decodes (URL and Unicode escapes,
base64, and compressed data inside base64) goes on the list as a further layer,
until nothing new appears. Every layer is scanned, and what is found is mapped
back through the layers to the characters of the original text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.spans import SPANS, Span, as_text, in_order, of_kinds
from retentio.llm.tables import documents, whole_text

KINDS = ("assign", "access", "hex")
#: What only a decoded layer shows carries these kinds.
DECODED = {kind: f"decoded_{kind}" for kind in KINDS}

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
LEAST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: Escapes of ASCII characters, of which alone further escapes can consist.
PLAIN_ESCAPE = re.compile(r"%[0-7][0-9A-Fa-f]|\\u00[0-7][0-9A-Fa-f]")
ESCAPE_START = re.compile(r"[%\\]")
ESCAPE_BEGUN = re.compile(r"(?:%[0-7]?|\\(?:u(?:0(?:0[0-7]?)?)?)?)\Z")
ESCAPE_ENDS = re.compile(rf"(?:{PLAIN_ESCAPE.pattern})\Z")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
URL_SAFE = str.maketrans("-_", "+/")
#: Compressed data is unpacked and scanned in parts of about so many bytes, as a few bytes can stand for gigabytes.
UNPACKED_AT_ONCE = 1 << 22
#: Text up to its last character that no credential, escape or base64 run can hold.
WHOLE_FINDS = re.compile(r"""(?s:.*)[^A-Za-z0-9+/_.=%\\"':\x20-]""")
SPACES = re.compile(r"\x20{2,}")
#: Text, the stretch (end exclusive) that it comes from, and whether it is that stretch unchanged.
Part = tuple[str, int, int, bool]


class Layer:
    """Decoded text and where its stretches come from in the original text.

    ``pieces`` are (start here, start there, end there, even): in an even piece
    each character stands for one of the original, otherwise the whole piece
    stands for the whole stretch.
    """

    def __init__(self, text: str, pieces: list[tuple[int, int, int, bool]]):
        self.text, self.pieces = text, pieces
        self.starts = [p[0] for p in pieces]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the original text behind ``start`` to ``end`` (exclusive, not empty)."""
        here, there, _, even = self.pieces[bisect_right(self.starts, start) - 1]
        first = there + (start - here if even else 0)
        here, there, stop, even = self.pieces[bisect_right(self.starts, end - 1) - 1]
        return first, there + end - here if even else stop


def scan(text: str) -> Iterator[Span]:
    """Credentials as they stand in ``text``, leftmost first and without overlap within a kind."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= LEAST_VALUE:
            yield "assign", *m.span()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def unescape(run: str) -> str:
    """The characters that a run of escapes of one sort stands for."""
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def opener(data: bytes):
    """A decompressor for ``data`` if it begins like a gzip, zlib, bzip2 or xz stream."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        return zlib.decompressobj(wbits=47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def unpacked(parts: Iterator[bytes]) -> Iterator[bytes]:
    """What the compressed streams at the start of the data hold, as far as they are sound."""
    data = b""
    while True:
        while len(data) < 6 and (more := next(parts, b"")):
            data += more
        stream = opener(data)
        if stream is None:
            return
        while not stream.eof:
            try:
                out = stream.decompress(data, UNPACKED_AT_ONCE)
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                return
            data = getattr(stream, "unconsumed_tail", b"")
            if out:
                yield out
            elif not data and not stream.eof:
                data = next(parts, b"")
                if not data:
                    return
        data = stream.unused_data


def texts_in(parts: Iterator[bytes]) -> Iterator[str]:
    """The data as text, with a mark for what is not UTF-8.

    Long data comes in several texts, none of which ends within anything to be found.
    Runs of spaces between such texts' words are shortened, which changes no finding.
    """
    decoder, held, size = getincrementaldecoder("utf-8")("replace"), [], 0
    for part in parts:
        text = decoder.decode(part)
        size += len(text)
        if size < UNPACKED_AT_ONCE:
            held.append(text)
            continue
        text = SPACES.sub(" ", text)
        whole = WHOLE_FINDS.match(text)
        if whole:
            yield "".join([*held, whole[0]])
            held, text = [], text[whole.end():]
        held.append(text)
        size = sum(map(len, held))
    yield "".join([*held, decoder.decode(b"", True)])


def decode_block(run: str) -> Iterator[str]:
    """The texts inside a base64 run: its data, and what that unpacks to until nothing is left to unpack."""
    run = run.rstrip("=").translate(URL_SAFE)
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return
    yield from texts_in(iter([data]))
    level, seen = partial(iter, [data]), {blake2b(data).digest()}
    while True:
        parts = unpacked(level())
        first = list(islice(parts, 4))
        if not first:
            return
        # Short data is kept, long data is unpacked once more for the level below.
        rest = next(parts, None)
        level = partial(iter, first) if rest is None else partial(lambda above: unpacked(above()), level)
        digest = blake2b()

        def noted(data: Iterator[bytes], digest=digest) -> Iterator[bytes]:
            for part in data:
                digest.update(part)
                yield part

        yield from texts_in(noted(chain(first, [rest] if rest else [], parts)))
        if digest.digest() in seen:
            return
        seen.add(digest.digest())


def plain_escapes(text: str) -> Iterator[Part]:
    """The text without escapes of ASCII characters, those that decoding puts together included.

    Decoded characters may complete a further escape, as in ``%252541``. Each
    character is therefore joined to those before it as soon as it is known, so a
    long nest of escapes takes one pass.
    """
    held: list[Part] = []
    at = 0
    while True:
        tail = "".join(part[0] for part in held[-6:])
        whole = ESCAPE_ENDS.search(tail)
        if whole:
            width = len(whole[0])
            held[-width:] = [(unescape(whole[0]), held[-width][1], held[-1][2], False)]
        elif at < len(text) and ESCAPE_BEGUN.search(tail):
            held.append((text[at], at, at + 1, True))
            at += 1
        else:
            yield from held
            start = ESCAPE_START.search(text, at)
            stop = start.start() if start else len(text)
            yield text[at:stop], at, stop, True
            if not start:
                return
            held, at = [(text[stop], stop, stop + 1, True)], stop + 1


def other_escapes(text: str) -> Iterator[Part]:
    """The text with each run of escapes decoded."""
    at = 0
    for m in ESCAPES.finditer(text):
        yield text[at:m.start()], at, m.start(), True
        plain, at = unescape(m[0]), m.end()
        width = len(m[0]) // len(plain)
        if width * len(plain) == len(m[0]) and width in (3, 6):
            for i, char in enumerate(plain):
                yield char, m.start() + i * width, m.start() + (i + 1) * width, False
        else:
            yield plain, *m.span(), False
    yield text[at:], at, len(text), True


def rebuilt(layer: Layer, parts: Iterator[Part]) -> Layer:
    """The layer that the parts of ``layer`` make up."""
    out, pieces, size = [], [], 0
    for text, start, end, kept in parts:
        if kept and text:
            # What stays as it is keeps the pieces it had.
            for i in range(bisect_right(layer.starts, start) - 1, len(layer.pieces)):
                here, there, stop, even = layer.pieces[i]
                if here >= end:
                    break
                shift = max(0, start - here)
                pieces.append((size + max(here - start, 0), there + shift if even else there, stop, even))
        elif text:
            pieces.append((size, *layer.origin(start, end), False))
        out.append(text)
        size += len(text)
    return Layer("".join(out), pieces)


def layers_in(layer: Layer) -> Iterator[Layer]:
    """The layers one decoding below."""
    if PLAIN_ESCAPE.search(layer.text):
        yield rebuilt(layer, plain_escapes(layer.text))
    elif ESCAPES.search(layer.text):
        yield rebuilt(layer, other_escapes(layer.text))
    for m in BASE64.finditer(layer.text):
        for inner in decode_block(m[0]):
            yield Layer(inner, [(0, *layer.origin(*m.span()), False)])


def secret_spans(text: str) -> list[Span]:
    """Credentials in ``text`` and in every layer below it."""
    found = set(scan(text))
    plain = {kind: {(s, e) for k, s, e in found if k == kind} for kind in KINDS}
    # A layer is done with before the next is decoded. The same text elsewhere in the document is another layer.
    work, seen = [layers_in(Layer(text, [(0, 0, len(text), True)]))], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        key = (blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.origin(0, len(layer.text)))
        if key in seen:
            continue
        seen.add(key)
        work.append(layers_in(layer))
        for kind, start, end in scan(layer.text):
            where = layer.origin(start, end)
            if where not in plain[kind]:
                found.add((DECODED[kind], *where))
    return in_order(found, KINDS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans of the credentials in each whole text.

    Spans are kind, start and end in code points of the original text, ordered by
    start; those that only decoding shows are ``decoded_assign`` and so on and
    cover the encoded characters. Null and empty texts have none; rows are
    treated one by one, so repeated rows repeat.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(text)]
                     for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(search, f"doc_id {id_type}, spans {SPANS}"))


def secrets_in_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: how many credentials of each kind it shows, and where."""
    found = find_secrets(documents(spark, location))
    counts = [F.size(of_kinds("spans", [kind])).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text(of_kinds("spans", KINDS)), 256).alias("base_sha256"),
                        as_text("spans").alias("spans"))
