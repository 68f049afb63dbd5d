"""Words of many texts at once as 64-bit hashes, and bit filters over hashed keys.

Hashes of word sequences are differences of running sums, so that a window of
any length costs the same. All sums wrap at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21           # text handled at once; a longer text is handled whole
BASE = 0x9E3779B97F4A7C15       # odd, so that it has an inverse
FILTER_BITS = 28                # a filter takes 32 MB at most
SEGMENT_BITS = 15               # bits that Spark packs into one value of bitmap_construct_agg

_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(4)
def _powers(size: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]))


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first powers of the base, or of its inverse."""
    return _powers(1 << max(16, count.bit_length()), pow(BASE, -1, 1 << 64) if inverse else BASE)[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones differ."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`between` takes the hash of any stretch."""
    return np.concatenate([[np.uint64(0)], np.cumsum(values * powers(len(values)))])


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end), wherever they stand."""
    return (sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts]


def byte_set(characters: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


def find_words(data: np.ndarray, breaks: np.ndarray,
               between_sets: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte and hash of each run of bytes outside ``breaks``.

    Runs are also cut where a byte of the first of ``between_sets`` stands before one of the second.
    """
    inside = np.concatenate([[False], ~breaks[data], [False]])
    if between_sets is None:
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
    else:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = between_sets[0][data[:-1]] & between_sets[1][data[1:]]
        starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, mix(between(running(_BYTES[data]), starts, ends))


def text_slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Parts of a batch with their texts joined by line feeds and the place where each text starts.

    ``text`` names a binary column; a null text counts as empty.
    """
    texts = [t or b"" for t in batch.column(text).to_pylist()]
    ends = np.cumsum([len(t) + 1 for t in texts])
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at), b"\n".join(texts[at:to]), np.concatenate([[0], ends[at:to - 1] - before])
        at = to


def bit_filter(keys: DataFrame, largest: int = FILTER_BITS) -> np.ndarray:
    """A bit set over the low bits of the column ``key``; see :func:`passes`.

    It has about 16 bits for each key, and never more than ``2 ** largest``:
    beyond that it lets more strangers pass, but still every key.
    """
    bits = min(largest, max(SEGMENT_BITS, (16 * keys.count()).bit_length()))
    slot = F.col("key").bitwiseAND((1 << bits) - 1)
    packed = keys.select(F.shiftright(slot, SEGMENT_BITS).alias("segment"), slot.bitwiseAND((1 << SEGMENT_BITS) - 1).alias("bit"))
    found = np.zeros((1 << bits - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for segment, bitmap in packed.groupBy("segment").agg(F.bitmap_construct_agg("bit")).collect():
        found[segment] = np.frombuffer(bitmap, np.uint8)
    return found.reshape(-1)


def passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for few others."""
    slot = keys & np.uint64(8 * len(found) - 1)
    return (found[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
