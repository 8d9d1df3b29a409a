"""Bloom filters over a column of 64-bit keys, built by tasks and merged piece by piece."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter for each key, and bits that a key sets.
BITS_PER_KEY, BITS_SET = 16, 4
#: Largest filter, in bits (16 MB). Beyond it a filter lets more keys through; it never misses one.
LARGEST_FILTER = 1 << 27
#: Bits in one piece of a filter, the unit in which tasks' filters are merged.
PIECE_BITS = 1 << 19


def filter_bits(keys: int) -> int:
    """Size of a filter for so many keys: a power of two within bounds."""
    return int(min(LARGEST_FILTER, max(PIECE_BITS, 1 << max(0, BITS_PER_KEY * keys - 1).bit_length())))


def positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bits that each key sets: one row per key."""
    keys = keys.astype(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([(keys + step * np.uint64(i)) % np.uint64(bits) for i in range(BITS_SET)], axis=1).astype(np.int64)


def key_filters(keyed: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the keys in column ``key``: those that occur, and those that may occur twice.

    Each task keeps a filter of the keys that it has seen and one of those that
    it has seen again. Merging two tasks' filters adds what both have seen.
    Pieces without a set bit are not sent.
    """
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)
        for batch in batches:
            keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
            at = positions(keys, bits)
            again[at[(counts > 1) | once[at].all(axis=1)]] = True
            once[at] = True
        for start in range(0, bits, PIECE_BITS):
            part = slice(start, start + PIECE_BITS)
            if once[part].any():
                yield pd.DataFrame({"piece": [start // PIECE_BITS],
                                    "once": [zlib.compress(np.packbits(once[part]).tobytes(), 1)],
                                    "again": [zlib.compress(np.packbits(again[part]).tobytes(), 1)]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once = again = np.zeros(PIECE_BITS // 8, dtype=np.uint8)
        for one, more in zip(parts["once"], parts["again"], strict=True):
            one = np.frombuffer(zlib.decompress(one), dtype=np.uint8)
            again = again | np.frombuffer(zlib.decompress(more), dtype=np.uint8) | (once & one)
            once = once | one
        return pd.DataFrame({"piece": parts["piece"][:1], "once": [zlib.compress(once.tobytes(), 1)],
                             "again": [zlib.compress(again.tobytes(), 1)]})

    schema = "piece int, once binary, again binary"
    whole = np.zeros((2, bits // 8), dtype=np.uint8)
    for row in keyed.select("key").mapInPandas(seen, schema).groupBy("piece").applyInPandas(merge, schema).collect():
        start = row["piece"] * PIECE_BITS // 8
        for i, name in enumerate(("once", "again")):
            whole[i, start:start + PIECE_BITS // 8] = np.frombuffer(zlib.decompress(row[name]), dtype=np.uint8)
    return whole[0], whole[1]


def passes(keys: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter ``kept``."""
    at = positions(keys, 8 * len(kept))
    return ((kept[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)


def may_hold(df: DataFrame, kept: np.ndarray, key: str) -> Column:
    """``passes`` as a column over the keys in column ``key``."""
    shared = df.sparkSession.sparkContext.broadcast(kept)

    @F.pandas_udf("boolean")
    def check(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(keys.to_numpy(), shared.value))

    return check(key)
