"""Phrases whose words belong together, found by partitioned frequent-phrase mining.

A phrase that occurs ``support`` times in a corpus cut into parts occurs at
least ``support / parts`` times in one of them. So each part is mined
completely at that lower support, what any part finds becomes a candidate, and
the candidates alone are counted exactly over the whole corpus. A part spans
many tasks; its counts meet in one shuffle of hashed phrases. Words and pairs
are mined first, and longer phrases only where all their pairs are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagekit.llm.storage import saved, ship_package
from usagekit.llm.wordhash import BASE, between, bit_filter, byte_set, find_words, mix, passes, running, text_slices
from usagekit.sources.tables import read_table

LONGEST = 4       # words
SUPPORT = 30
PARTS = 4         # few, since the lowered support then spares most candidates; 16 at most
TOP = 2000
ABSORBED = 80     # percent of a phrase's occurrences within a longer one
SCALE = 2_000_000
BUFFERED = 1_000_000  # keys held by a task before they are counted and passed on

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _keys(texts: bytes, lang: str, sizes: range) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each phrase length: the length, all phrases' first words and keys, and the bounds of all words."""
    data = np.frombuffer(texts, np.uint8)
    ends_piece = byte_set(PIECE_ENDS)
    starts, ends, words = find_words(data, ends_piece | byte_set(b" \t"))
    piece = np.cumsum(ends_piece[data])[starts] if len(starts) else starts
    sums, seed = running(words), np.uint64(xxhash.xxh64_intdigest(lang.encode()))
    for size in sizes:
        first = np.arange(max(0, len(words) - size + 1))
        first = first[piece[first] == piece[first + size - 1]]
        yield size, first, mix(between(sums, first, first + size) + seed + np.uint64(size * BASE % 2**64)), starts, ends


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Lower-case texts of a batch, a slice at a time, with their language."""
    for part, _, _ in text_slices(batch, "text"):
        rows = sorted(zip(part.column("lang").to_pylist(), part.column("text").to_pylist()), key=lambda r: r[0])
        for lang, group in groupby(rows, key=lambda r: r[0]):
            yield lang, b"\n".join(t or b"" for _, t in group).translate(SMALL)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def mine_parts(texts: DataFrame, sizes: range, support: int, parts: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Keys of phrases that reach their share of ``support`` in at least one part of ``texts`` (lang, text)."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.uint64(TaskContext.get().partitionId() % parts)
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = _summed(held)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        for batch in batches:
            for lang, joined in _by_lang(batch):
                linked = None
                if known.value is not None:   # whether the pair that starts at each word is a candidate
                    for _, first, keys, starts, _ in _keys(joined, lang, range(2, 3)):
                        linked = np.zeros(len(starts), bool)
                        linked[first] = passes(known.value, keys >> np.uint64(4))
                for length, first, keys, _, _ in _keys(joined, lang, sizes):
                    if linked is not None:
                        keys = keys[np.logical_and.reduce([linked[first + k] for k in range(length - 1)])]
                    if len(keys):
                        found, counts = np.unique(keys & ~np.uint64(15) | part, return_counts=True)
                        held.append((found, counts))
                        size += len(found)
                if size > BUFFERED:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    counted = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= -(-support // parts)).select(F.shiftrightunsigned("key", 4).alias("key")).distinct()


def count_candidates(texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Exact counts (lang, phrase, n) of the candidates; the row without a phrase counts all words of a language."""
    known = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        held: dict[tuple[str, int], list] = {}

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([k[0] for k in held], pa.string()), "phrase": pa.array([v[0] for v in held.values()], pa.binary()),
                "n": pa.array([v[1] for v in held.values()], pa.int64())})

        for batch in batches:
            for lang, joined in _by_lang(batch):
                for length, first, keys, starts, ends in _keys(joined, lang, range(1, LONGEST + 1)):
                    if length == 1:
                        totals[lang] = totals.get(lang, 0) + len(first)
                    kept = passes(known.value, keys >> np.uint64(4))
                    found, at, counts = np.unique(keys[kept], return_index=True, return_counts=True)
                    at = first[kept][at]
                    for key, a, b, n in zip(found.tolist(), starts[at].tolist(), ends[at + length - 1].tolist(), counts.tolist()):
                        entry = held.get((lang, key))
                        if entry is None:
                            held[lang, key] = [b" ".join(joined[a:b].split()), n]
                        else:
                            entry[1] += n
                if len(held) > BUFFERED // 8:
                    yield flush()
                    held.clear()
        if held:
            yield flush()
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(totals), pa.string()), "phrase": pa.nulls(len(totals), pa.binary()),
                                          "n": pa.array(list(totals.values()), pa.int64())})

    counts = texts.mapInArrow(count, "lang string, phrase binary, n long")
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _exact(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, parts: int = PARTS, top: int = TOP) -> DataFrame:
    """The best phrases of each language of ``docs`` (text, lang).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts of its weakest cut), n (all words of the language) and score. A null
    language is ``und``, a null text is empty, repeated rows count each time.
    Ties go to the more frequent phrase, then to the first in byte order.
    """
    if not 1 <= parts <= 16:
        raise ValueError("parts must be from 1 to 16")
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    short = saved(mine_parts(texts, range(1, 3), support, parts), "short-phrases")
    long = saved(mine_parts(texts, range(3, LONGEST + 1), support, parts, bit_filter(short)), "long-phrases")
    counts = saved(count_candidates(texts, bit_filter(short.union(long))).where(F.col("phrase").isNull() | (F.col("n") >= support)), "phrase-counts")
    phrases = counts.where(F.col("phrase").isNotNull()).withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    longer = phrases.where("size > 2").select("lang", "n", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    longer = longer.select("lang", "n", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("first"))
    within = longer.groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longest"))
    rows = phrases.where("size > 1").join(within, ["lang", "phrase"], "left")
    rows = rows.where(F.col("longest").isNull() | (_exact("longest") * 100 < _exact("n") * ABSORBED))

    cuts = rows.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right"))
    part = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("above", _exact("a") * SCALE).withColumn("below", _exact("l") + _exact("r"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of the documents in each language."""
    return collocations(read_table(spark, tables_dir, "documents"))
