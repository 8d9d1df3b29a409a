"""SentencePiece ids of whole texts, and texts from ids, for vocabularies that merge pairs.

The encoder starts from single characters. An agenda holds every pair of
neighbours that together form a piece, best score first; the pair on top is
merged, and the pairs that it now forms join the agenda. No piece reaches from one
word into the next, so repeated words are looked up instead of merged again. The
ids of every text are then compared with those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from retentio.llm.tables import documents, vocabulary_file, whole_text

#: How the library writes a space.
SPACE = "▁"
SIGNS = r"\x00-/:-@\[-`{-~\xA1-\xBF\u2010-\u2027\u2030-\u205E"
#: Ways to cut a text into words, finest first: letters or signs, up to a space, not at all.
WORDS = [re.compile(f"{SPACE}*(?:[^{SPACE}{SIGNS}]+|[{SIGNS}]+)|{SPACE}+"),
         re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), re.compile("(?s).+")]
#: Words that one Python worker remembers, and the characters of the longest of them.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 400_000, 48


class PieceEncoder(dict):
    """The ids of words, worked out on first use, for one merge-type vocabulary with byte pieces.

    ``encode(text)`` gives the begin id, the ids of the text and the end id as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = SentencePieceProcessor(model_proto=model)
        packed = [np.array([i], "<u4").tobytes() for i in range(library.get_piece_size())]
        merging = [i for i in range(len(packed))
                   if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): packed[i] for i in merging}
        self.ranks = {library.id_to_piece(i): -library.get_score(i) for i in merging}
        self.begin, self.end = packed[library.bos_id()], packed[library.eos_id()]
        single = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(library.is_byte, single)):
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.byte_ids = [packed[i] for i in single]
        # Where every piece is a single word, no pair merges across the bounds of words.
        self.words = next(words for words in WORDS if all(map(words.fullmatch, self.ids)))

    def merged(self, word: str) -> list[str]:
        """The pieces of ``word``: the best-ranked pair of neighbours merges first, the leftmost of equals."""
        ranks, parts, end = self.ranks, list(word), len(word)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        pairs = [word[i:i + 2] for i in range(end - 1)]
        agenda = [(ranks[pair], left, pair) for left, pair in enumerate(pairs) if pair in ranks]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A pair is out of date once either side has merged with another neighbour.
            if right == end or not parts[left] or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            right = after[left] = after[right]
            before[right] = left
            if right < end and (longer := pair + parts[right]) in ranks:
                heappush(agenda, (ranks[longer], left, longer))
            if left and (longer := parts[before[left]] + pair) in ranks:
                heappush(agenda, (ranks[longer], before[left], longer))
        return [part for part in parts if part]

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(self.ids[piece] if piece in self.ids else b"".join(self.byte_ids[b] for b in piece.encode())
                       for piece in self.merged(word))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = self.words.findall(self.library.normalize(text))
        return b"".join([self.begin, *map(self.__getitem__, words), self.end])

    def agrees(self, text: str, ids: bytes) -> bool:
        """Whether the library gives the same ids for the whole text."""
        return np.array(self.library.encode(text, add_bos=True, add_eos=True), dtype="<u4").tobytes() == ids

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def shared_model(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    with open(vocabulary_file("piece_bpe_32k.model", path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_encoders: dict[int, PieceEncoder] = {}


def encoder_for(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, so that later tasks find its words."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode(docs: DataFrame, model_path: str | None = None, read_back: bool = False) -> DataFrame:
    """Add the SentencePiece ids of every whole text, with begin and end ids.

    Returns the input as the struct ``row``, so that its column names are free,
    with ids (binary: little-endian unsigned 32-bit integers) and
    ``as_library``, which says whether the sentencepiece library gives the same.
    ``read_back`` adds ``decoded``, the text that the library reads from the ids.
    A null text is treated as empty and has the begin and end ids alone.
    """
    model = shared_model(docs.sparkSession, model_path)
    fields = ["ids", "as_library", *(["decoded"] if read_back else [])]

    @F.pandas_udf("ids binary, as_library boolean" + ", decoded string" * read_back)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(model.value)
        for texts in batches:
            found = pd.DataFrame({"ids": [encoder.encode(text) for text in texts]})
            found["as_library"] = list(map(encoder.agrees, texts, found["ids"]))
            if read_back:
                found["decoded"] = list(map(encoder.decode, found["ids"]))
            yield found

    return (docs.select(F.struct("*").alias("row"), encoded(whole_text()).alias("found"))
            .select("row", *[f"found.{name}" for name in fields]))


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``decoded``: the text that the library reads from the binary column ``ids`` (null: null)."""
    model = shared_model(encoded.sparkSession, model_path)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(encoder_for(model.value).decode, na_action="ignore")

    return encoded.withColumn("decoded", decoded("ids"))


def pieces_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """For every document: how many SentencePiece ids it has, and hashes of the ids and of the text read back."""
    docs = documents(spark, location).select("doc_id", "text")
    return encode(docs, read_back=True).select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "as_library")
