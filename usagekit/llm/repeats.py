"""Long passages that an earlier document already holds, found on a compacted De Bruijn graph.

Each window of words is an edge from its first words to its last ones. Edges
are grouped by their smallest ten-word gram, which equal windows share, so
neighbouring edges of a text with the same gram form one path. A path that
returns unchanged is kept once, with its first document. Only where different
paths share a gram, so that the graph branches, are single edges compared.
Places in the source texts then turn edges into stretches of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm.storage import saved, ship_package
from usagekit.llm.wordhash import between, bit_filter, byte_set, find_words, mix, passes, running, text_slices
from usagekit.sources.tables import read_table

WINDOW = 50   # words
GRAM = 10     # words that place a window on a path
SPACE = b" \t\n\x0b\x0c\r"
LAST = (1 << 63) - 1
PATH = ["gram", "path", "edges"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _paths(texts: bytes, begins: np.ndarray, window: int) -> tuple[np.ndarray, ...] | None:
    """The paths of a slice of texts: text, first word in the text, first and last edge, gram; then the running sums."""
    starts, _, words = find_words(np.frombuffer(texts, np.uint8), byte_set(SPACE))
    gram = min(GRAM, window)
    if len(words) < window:
        return None
    sums = running(words)
    at = np.arange(len(words) - gram + 1)
    lowest = mix(_smallest(mix(between(sums, at, at + gram)), window - gram + 1))
    text = np.searchsorted(begins, starts, "right") - 1
    whole = text[:len(lowest)] == text[window - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (lowest[1:] != lowest[:-1]) | (text[1:len(lowest)] != text[:len(lowest) - 1])
    first = np.flatnonzero(new)
    if not len(first):
        return None
    # A path ends where the next one begins, or before edges that would leave their text.
    gaps = np.flatnonzero(~whole)
    following = np.append(gaps, len(whole))[np.searchsorted(gaps, first)]
    last = np.minimum(np.append(first[1:], len(whole)), following) - 1
    word_of = first - np.searchsorted(text, text[first])
    return text[first], word_of, first, last, lowest[first], sums


def _repeated_grams(texts: DataFrame, window: int) -> DataFrame:
    """Grams (key) that place windows of two or more documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, joined, begins in text_slices(batch, "text"):
                if (found := _paths(joined, begins, window)) is None:
                    continue
                docs, grams = part.column("doc").to_numpy()[found[0]], found[4].view(np.int64)
                order = np.lexsort((docs, grams))
                docs, grams = docs[order], grams[order]
                new = np.concatenate([[True], grams[1:] != grams[:-1]])
                last = np.append(np.flatnonzero(new)[1:], len(grams)) - 1
                yield pa.RecordBatch.from_arrays([pa.array(grams[new]), pa.array(docs[new]), pa.array(docs[last])], ["key", "low", "high"])

    grams = texts.select("doc", "text").mapInArrow(scan, "key long, low long, high long")
    return grams.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("key")


def _repeated_paths(texts: DataFrame, grams: np.ndarray, window: int) -> DataFrame:
    """Paths with such grams: doc, mark, word (where it begins), PATH and the hashes of its edges."""
    known = texts.sparkSession.sparkContext.broadcast(grams)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, joined, begins in text_slices(batch, "text"):
                if (found := _paths(joined, begins, window)) is None:
                    continue
                text, word, first, last, gram, sums = found
                kept = np.flatnonzero(passes(known.value, gram))
                if not len(kept):
                    continue
                text, word, first, last, gram = (column[kept] for column in (text, word, first, last, gram))
                counts = last - first + 1
                ends = np.cumsum(counts)
                edge = np.arange(ends[-1]) + np.repeat(first - ends + counts, counts)
                hashes = between(sums, edge, edge + window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(text)), part.column("mark").take(pa.array(text)), pa.array(word), pa.array(gram.view(np.int64)),
                     pa.array(between(sums, first, last + window).view(np.int64)), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes))],
                    ["doc", "mark", "word", *PATH, "hashes"])

    return texts.mapInArrow(scan, "doc long, mark long, word long, gram long, path long, edges long, hashes array<long>")


def repeated_words(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of ``texts`` (doc, mark, text) whose windows all stand in a text with a smaller doc.

    Returns doc, mark and ``stretches``: the first and last-plus-one word of
    each. Stretches may overlap. ``mark`` tells texts with the same doc apart.
    """
    grams = saved(_repeated_grams(texts, window), "repeated-grams")
    places = saved(_repeated_paths(texts, bit_filter(grams), window), "paths")
    # Equal paths have equal hashes, so any of their lists will do.
    distinct = saved(places.groupBy(*PATH).agg(F.min("doc").alias("first_doc"), F.any_value("hashes").alias("hashes")), "distinct-paths")
    branching = distinct.groupBy("gram").agg(F.count("*").alias("paths")).where("paths > 1").select("gram")
    edges = distinct.join(branching, "gram", "left_semi").select(*PATH, "first_doc", F.posexplode("hashes").alias("edge", "hash"))
    edges = saved(edges, "edges")
    earliest = edges.groupBy("gram", "hash").agg(F.min("first_doc").alias("earliest"), F.max("first_doc").alias("latest"))
    earlier = edges.join(earliest.where("earliest < latest"), ["gram", "hash"]).where("earliest < first_doc")
    earlier = earlier.groupBy(*PATH).agg(F.collect_set("edge").alias("earlier"))
    decided = distinct.drop("hashes").join(earlier, PATH, "left")
    found = places.drop("hashes").join(decided, PATH).where("first_doc < doc OR earlier IS NOT NULL")
    whole = F.array(F.struct(F.col("word").alias("start"), (F.col("word") + F.col("edges") + (window - 1)).alias("end")))
    single = F.transform("earlier", lambda edge: F.struct((F.col("word") + edge).alias("start"), (F.col("word") + edge + window).alias("end")))
    found = found.select("doc", "mark", F.when(F.col("first_doc") < F.col("doc"), whole).otherwise(single).alias("stretches"))
    return found.groupBy("doc", "mark").agg(F.flatten(F.collect_list("stretches")).alias("stretches"))


def without_repeats(docs: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) without the words that an earlier document has in the same window.

    Returns the columns ``keep`` with ``n_words``, ``n_removed`` and
    ``kept_text``, whose words are joined by one space; columns with these
    names are replaced. Windows are judged on the given texts, not on what is
    left of them. A null text has no words. Rows with the same doc_id do not
    count as earlier than one another; rows without one come last.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in keep if c not in ("n_words", "n_removed", "kept_text")]
    text = F.col("text").cast("binary")
    given = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                        F.xxhash64(text).alias("mark"), text.alias("text"))
    found = saved(repeated_words(given.select("doc", "mark", "text"), window), "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_slices(batch, "text"):
                out, counts, removed = [], [], []
                for text, stretches in zip(part.column("text").to_pylist(), part.column("stretches").to_pylist()):
                    words = (text or b"").split()
                    counts.append(len(words))
                    left = words
                    if stretches:
                        left, done = [], 0
                        for start, end in sorted((s["start"], s["end"]) for s in stretches):
                            left += words[done:start]
                            done = max(done, end)
                        left += words[done:]
                    removed.append(len(words) - len(left))
                    out.append(b" ".join(left))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(out, pa.binary())], ["row", "n_words", "n_removed", "kept_text"])

    joined = given.join(found, ["doc", "mark"], "left").select("row", "text", "stretches")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text binary"
    return joined.mapInArrow(cut, schema).select("row.*", "n_words", "n_removed", F.col("kept_text").cast("string").alias("kept_text"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, and a digest of the rest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
