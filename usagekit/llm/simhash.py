"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks. Two that differ in few bits agree in most
blocks, so they meet when joined on every choice of that many blocks; the
number of differing bits is then counted. Equal fingerprints are joined as one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagekit.llm.storage import saved, ship_package
from usagekit.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 5
PAIRED = 64   # fingerprints in a block up to which its pairs are compared one by one
SEED = 42


def _fingerprint(text: bytes | None, words: int) -> int:
    """Signed 64-bit fingerprint; bytes split at ASCII white space and lower-case A-Z only."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 50_000):
        part = tokens[at:min(at + 50_000, count) + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(words: int = SHINGLE_WORDS):
    """Column function from a text (as binary) to its fingerprint. A null or empty text gives 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words) for t in texts], dtype="int64")

    return of


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Every choice of ``blocks - max_bits`` of the blocks, as signed 64-bit masks."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, paired: int = PAIRED) -> DataFrame:
    """Links (a > b) that join every two distinct fingerprints ``fp`` within ``max_bits``, directly or over others.

    Crowded blocks are not compared pair by pair. There, each fingerprint is
    listed under itself and under the 64 values one bit away; those listed
    under one value differ in two bits at most and are linked to the smallest.
    """
    if not 0 <= max_bits <= 2 or blocks <= max_bits:
        raise ValueError("max_bits must be 0, 1 or 2, and less than blocks")
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                     for k, m in enumerate(block_masks(max_bits, blocks))))
    keyed = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.choice", "key.part")
    shared = keyed.groupBy("choice", "part").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(keyed.join(shared, ["choice", "part"]), "blocks")
    few = members.where(F.col("size") <= paired).drop("size")
    other = few.withColumnRenamed("fp", "b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.withColumnRenamed("fp", "a").join(other, ["choice", "part"]).where(F.col("a") > F.col("b"))
    pairs = pairs.where(differing <= max_bits).select("a", "b")
    crowded = members.where(F.col("size") > paired).select("fp").distinct()
    bits = F.array(F.lit(0).cast("long"), *(F.lit((1 << k) - (1 << 64) * (k == 63)).cast("long") for k in range(64)))
    if max_bits == 2:
        near = crowded.select("fp", F.explode(bits).alias("bit")).select("fp", F.col("fp").bitwiseXOR(F.col("bit")).alias("near"))
        under = Window.partitionBy("near")  # 65 rows at most
    else:
        # One bit: equal but for a bit that is left out. None: distinct values are never linked.
        near = crowded.select("fp", F.explode(bits).alias("bit")).where(F.lit(max_bits == 1) & (F.col("bit") != 0))
        near = near.select("fp", "bit", F.col("fp").bitwiseAND(F.bitwise_not("bit")).alias("near"))
        under = Window.partitionBy("near", "bit")
    stars = near.select(F.col("fp").alias("a"), F.min("fp").over(under).alias("b")).where("a > b")
    return pairs.union(stars).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest member (root) of the connected group of each linked value (node), for links (a > b).

    Each round hangs all neighbours of a value under its smallest one, first
    the larger neighbours and then the smaller; groups become stars after a
    number of rounds that grows with the logarithm of their size.
    """

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return down.union(least.select("a", F.col("least").alias("b"))).distinct()

    def sums(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    now = saved(links, "links")
    before = sums(now)
    while before[0]:
        now = saved(hang(hang(now, True), False), "links")
        if (after := sums(now)) == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, keep: list[str], words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text, ...) whose fingerprints are linked.

    Returns the columns ``keep`` with ``fingerprint`` (long), ``component_id``
    (smallest doc_id of the group; null if it has none) and ``first_of_group``,
    true for exactly one row of each group: one with the smallest doc_id.
    Columns of ``docs`` with these names are replaced. Texts without words
    share the fingerprint 0 and are grouped like any others.
    """
    ship_package(docs.sparkSession)
    # One column holds all that is kept, so that no name in it can clash with those used here.
    given = F.struct(*(c for c in keep if c not in ("fingerprint", "component_id", "first_of_group"))).alias("given")
    marked = docs.select(given, F.col("doc_id").cast("long").alias("doc"), fingerprint(words)(F.col("text").cast("binary")).alias("fp"))
    rows = saved(marked.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col("doc").isNull().alias("none"), "doc", "row"))
    prints = saved(rows.groupBy("fp").agg(first.alias("lowest")), "prints")
    roots = components(close_pairs(prints.select("fp"), max_bits))
    grouped = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first_of_root = grouped.groupBy("root").agg(F.min("lowest").alias("first"))
    # Written, so that Spark knows its size and shuffles whole texts only where this is too large to broadcast.
    lookup = saved(grouped.join(first_of_root, "root").select("fp", "first"), "groups")
    return rows.join(lookup, "fp").select(
        "given.*", F.col("fp").alias("fingerprint"), F.col("first.doc").alias("component_id"),
        (F.col("first.row") == F.col("row")).alias("first_of_group"))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
