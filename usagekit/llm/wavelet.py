"""Token ids as wavelet matrices: compressed shards that answer queries without being unpacked.

A shard keeps one bit-plane per bit of the largest id. Each plane is stored in
the order left by the planes above it (zeros first, then ones), with running
counts of ones, so that reading one token, counting a token in a range and
finding its occurrences take one step per plane.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagekit.llm.bpe import PLAIN, byte_names, tokenizer_text
from usagekit.llm.storage import ship_package, work_path
from usagekit.llm.wordhash import byte_set, find_words, text_slices
from usagekit.sources.tables import read_table

SHARD_TOKENS = 1 << 22  # tokens after which a shard is closed; bounds a task's memory
END_ID = 1              # appended to each document
CACHED_WORDS = 2_000_000  # kept by a worker; they only save work
BLOCK = 64              # bytes of a plane between two running counts
SPACE = byte_set(b" \t\n\r\x0b\x0c")
LETTER, MARK = byte_set(bytes([*range(65, 91), *range(97, 123)])), byte_set(b".,;:!?")


class WaveletMatrix:
    """A sequence of ids below ``2 ** bits``."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.zeros = length, planes, zeros
        self.counts = [self._running(p) for p in planes]

    @staticmethod
    def _running(plane: np.ndarray) -> np.ndarray:
        ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.int64)
        return np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros, now = [], [], ids
        for bit in reversed(range(bits)):
            one = (now >> bit & 1).astype(bool)
            planes.append(np.packbits(one, bitorder="little"))
            low = now[~one]
            zeros.append(len(low))
            now = np.concatenate([low, now[one]])
        return cls(len(ids), planes if len(ids) else [], zeros if len(ids) else [])

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.planes), *self.zeros], "<u8").tobytes()
        return head + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, bits = (int(x) for x in np.frombuffer(data, "<u8", 2))
        zeros = [int(x) for x in np.frombuffer(data, "<u8", bits, 16)]
        size, at = (length + 7) // 8, 16 + 8 * bits
        return cls(length, [np.frombuffer(data, np.uint8, size, at + size * k) for k in range(bits)], zeros)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        byte = at >> 3
        block = byte // BLOCK
        plane = self.planes[level]
        ones = int(self.counts[level][block]) + int(np.bitwise_count(plane[block * BLOCK:byte]).sum())
        return ones + (int(plane[byte]) & (1 << (at & 7)) - 1).bit_count() if at & 7 else ones

    def _select(self, level: int, one: int, k: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            before = self._rank(level, middle)
            low, high = (middle, high) if (before if one else middle - before) <= k else (low, middle)
        return low

    def access(self, at: int) -> int:
        """The id at one position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3]) >> (at & 7) & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences within [start, end) lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id in [start, end)."""
        low, high = self._range(token, start, self.length if end is None else end)
        return high - low

    def locate(self, token: int, start: int = 0, end: int | None = None) -> Iterator[int]:
        """Positions of an id in [start, end), ascending."""
        for at in range(*self._range(token, start, self.length if end is None else end)):
            for level in reversed(range(len(self.planes))):
                one = token >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, one, at - self.zeros[level] if one else at)
            yield at

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing each plane's split from the last to the first."""
        now = np.zeros(self.length, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            before = np.empty_like(now)
            before[~one] = now[:zeros]
            before[one] = now[zeros:] | np.uint32(1 << bit)
            now = before
        return now


class WordTable:
    """Ids of the words met so far, found by the words' 64-bit hashes, many at once."""

    def __init__(self):
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Where the sorted ``keys`` are new."""
        if not len(self.keys):
            return np.arange(len(keys))
        return np.flatnonzero(self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys)

    def add(self, keys: np.ndarray, ids: list[bytes]) -> None:
        """Add new, sorted ``keys``."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.keys, self.sizes = np.insert(self.keys, at, keys), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])

    def spell(self, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``keys[places]`` in a row, and the number of ids of each word."""
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at][places]
        ends = np.cumsum(sizes)
        shift = self.starts[at][places] - (ends - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


class ChunkEncoder:
    """Whole texts through the tokenizers library, which sees each distinct word once.

    Only for tokenizers that drop white space, where chunks between white space are independent.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.bits = max(1, (self.library.get_vocab_size() - 1).bit_length())
        self.by_chunk = not self._ids([" \n "])[0]
        self.table = WordTable()
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        word, comma, both = self._ids(["thé", ",", "Thé,"])
        # Whether case is dropped and punctuation stands alone, so that all forms of a word share its ids.
        self.by_word = self.by_chunk and both == word + comma and word == self._word("thé")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """Ids of a word in lower case, which neither normalisation nor splitting changes."""
        return array("I", [t.id for t in self.model.tokenize(byte_names(word))]).tobytes()

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = [self._word(w.lower()) if self.by_word and (m := PLAIN.fullmatch(w)) and not m[2] else None for w in words]
        rest = iter(self._ids([w for w, known in zip(words, ids) if known is None]))
        self.table.add(keys, [next(rest) if known is None else known for known in ids])

    def encode(self, texts: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Parts of a batch (text as binary, ...) with the ids of their texts in a row and the number of ids of each.

        A null text has none.
        """
        for part, data, firsts in text_slices(texts, "text"):
            if not self.by_chunk:
                each = self._ids([(t or b"").decode() for t in part.column("text").to_pylist()])
                yield part, np.frombuffer(b"".join(each), "<u4"), np.array([len(ids) // 4 for ids in each], np.int64)
                continue
            # Lower case must not turn other text into a special token.
            lower = data.lower() if self.by_word else data
            if any(lower.count(s) != data.count(s) for s in self.special):
                lower = data
            starts, ends, hashes = find_words(np.frombuffer(lower, np.uint8), SPACE, (LETTER, MARK) if self.by_word else None)
            keys, first, places = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.table.keys) > CACHED_WORDS:
                self.table = WordTable()
            new = self.table.unknown(keys)
            at = first[new]
            self._learn(keys[new], [lower[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            ids, sizes = self.table.spell(keys, places)
            before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, np.append(firsts, len(data)))]
            yield part, ids, np.diff(before)


@lru_cache(2)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


SHARDS = "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, matrix binary"


def write_shards(docs: DataFrame, path: str, definition: str, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` as shards in ascending doc_id order.

    Null ids come first; rows with equal ids are ordered by text. A null text
    has only its end id. A document is never split between shards.
    """

    ship_package(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        bits = max(encoder.bits, end_id.bit_length())
        end = np.array([end_id], "<u4")
        doc_ids, lengths, parts, size, shard = [], [], [], 0, 0

        def close():
            ids = np.concatenate(parts)
            small = ids.astype(np.uint16) if bits <= 16 else ids
            matrix = WaveletMatrix.build(small, bits).to_bytes()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(ids)], pa.int64()), "matrix": pa.array([matrix], pa.binary())})

        part = 0
        for batch in batches:
            for piece, ids, sizes in encoder.encode(batch):
                part = piece.column("part")[0].as_py()
                at = 0
                for doc_id, n in zip(piece.column("doc_id").to_pylist(), sizes.tolist()):
                    doc_ids.append(doc_id)
                    lengths.append(n + 1)
                    parts += [ids[at:at + n], end]
                    at += n
                    size += n + 1
                    if size >= shard_tokens:
                        yield close()
                        doc_ids, lengths, parts, size, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.select(F.spark_partition_id().alias("part"), "doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(build, SHARDS)
     .write.option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the shards at ``path``.

    Columns: part, shard, doc_id, offset (within the shard), n_tokens and ids
    (little-endian 32-bit integers as binary). :func:`with_starts` adds the
    position among all tokens.
    """

    ship_package(spark)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in ("part", "shard", "doc_ids", "lengths", "matrix")}
                ids = WaveletMatrix.from_bytes(one["matrix"]).decode().astype("<u4", copy=False)
                ends = np.cumsum(one["lengths"])
                offsets = ends - one["lengths"]
                for at in range(0, len(ends), 1000):
                    to = slice(at, at + 1000)
                    n = len(ends[to])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([one["part"]] * n, pa.int32()), "shard": pa.array([one["shard"]] * n, pa.int32()),
                        "doc_id": pa.array(one["doc_ids"][to], pa.int64()), "offset": pa.array(offsets[to], pa.int64()),
                        "n_tokens": pa.array(one["lengths"][to], pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(offsets[to], ends[to])], pa.binary())})

    return spark.read.schema(SHARDS).parquet(path).mapInArrow(
        unpack, "part int, shard int, doc_id bigint, offset bigint, n_tokens bigint, ids binary")


def with_starts(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Replace part, shard and offset by ``start``, the number of tokens before the document.

    Offsets are added up in two steps, so that the window over everything sees
    one row per part only. Drop the ids before, so that the join moves small rows.
    """
    shards = spark.read.schema(SHARDS).parquet(path).select("part", "shard", "n_tokens")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("earlier"))
              .join(parts, "part").select("part", "shard", (F.col("base") + F.col("earlier")).alias("first")))
    return (rows.join(starts, ["part", "shard"]).withColumn("start", F.col("first") + F.col("offset"))
            .drop("part", "shard", "offset", "first"))


def token_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as wavelet shards, read them back, and return each document's place and checksum."""
    path = work_path(spark, "token-shards")
    write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_text())
    rows = read_shards(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(rows, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
