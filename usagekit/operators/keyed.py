"""Keyed-table operations as bulk DataFrame-to-DataFrame jobs.

A keyed store is either a long cell table (row_key, family, qualifier,
version, value) or a table with key columns. Upserts, counters, scans and
deletes are joins, aggregations and filters over whole tables; nothing is
fetched row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagekit.functions.columns import row_key, try_long

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def with_row_key(df: DataFrame, columns: list[str | Column], sep: str = "#", name: str = "row_key") -> DataFrame:
    return df.withColumn(name, row_key(*columns, sep=sep))


def rows_to_cells(df: DataFrame, key: str | Column, family: str, qualifier: str | Column,
                  value: str | Column, version: int | Column) -> DataFrame:
    """One cell per row: (row_key, family, qualifier, version, value as text)."""
    def c(x: str | Column) -> Column:
        return F.col(x) if isinstance(x, str) else x

    v = version if isinstance(version, Column) else F.lit(version).cast("bigint")
    return df.select(c(key).alias("row_key"), F.lit(family).alias("family"), c(qualifier).alias("qualifier"),
                     v.alias("version"), c(value).cast("string").alias("value"))


def columns_to_cells(df: DataFrame, key: str, family: str, columns: list[str], version: int) -> DataFrame:
    """Unpivot named columns of wide rows into cells (null values are not written)."""
    long = df.select(key, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [key], columns, "qualifier", "value")
    return long.where("value IS NOT NULL").select(
        F.col(key).alias("row_key"), F.lit(family).alias("family"), "qualifier",
        F.lit(version).cast("bigint").alias("version"), "value")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Last write wins: each (row_key, family, qualifier) at its greatest version."""
    return (cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("c"))
            .select(*CELL, "c.version", "c.value"))


def cells_to_rows(cells: DataFrame, family: str, qualifiers: dict[str, str],
                  decode=try_long) -> DataFrame:
    """Current values of listed qualifiers of one family, one typed row per key."""
    cur = latest_cells(cells.where(F.col("family") == family)
                       .where(F.col("qualifier").isin(list(qualifiers))))
    wide = cur.groupBy("row_key").pivot("qualifier", list(qualifiers)).agg(F.first("value"))
    keys = cells.where(F.col("family") == family).select("row_key").distinct()
    wide = keys.join(wide, "row_key", "left")
    return wide.select("row_key", *[decode(F.col(q)).alias(name) for q, name in qualifiers.items()])


def insert_absent(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add only rows whose key is new; existing rows win and never change."""
    fresh = rows.join(table.select(*keys), keys, "left_anti")
    return table.unionByName(fresh.select(*table.columns))


def upsert_latest(table: DataFrame, updates: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Last write wins per key by ``version``; keys not written survive unchanged."""
    both = table.unionByName(updates.select(*table.columns))
    others = [c for c in table.columns if c not in keys]
    return (both.groupBy(*keys).agg(F.max(F.struct(version, *[c for c in others if c != version])).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def add_counters(table: DataFrame, deltas: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add signed amounts to counters; a missing counter starts at 0."""
    both = table.select(*keys, value).unionByName(deltas.select(*keys, value))
    return both.groupBy(*keys).agg(F.sum(value).alias(value))


def lookup_keys(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    return table.join(keys_df.select(*keys).distinct(), keys, "left_semi")


def lookup_latest(cells: DataFrame, asked: DataFrame, name: str = "current") -> DataFrame:
    """Each row of ``asked`` (row_key, family, qualifier, ...) with the current value of its cell, or null.

    Versions are compared after the lookup, so cells that no row asks for are
    never sorted or aggregated. Equal rows of ``asked`` come back as one.
    """
    versions = cells.select(*CELL, F.struct("version", F.col("value").alias("text")).alias("_cell"))
    found = asked.join(versions, CELL, "left").groupBy(*asked.columns).agg(F.max("_cell").alias("_cell"))
    return found.select(*asked.columns, F.col("_cell.text").alias(name))


def write_cells(cells: DataFrame, path: str, files: int = 32) -> None:
    """Write cells in key order, each file with the key's range and a Bloom filter, so that lookups skip most files."""
    (cells.repartitionByRange(files, "row_key").sortWithinPartitions("row_key").write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#row_key", "true").parquet(path))


def read_keys(cells: DataFrame, keys: list[str]) -> DataFrame:
    """The cells of a few keys. Equality tests reach the files, where ranges and Bloom filters rule most of them out."""
    return cells.where(reduce(lambda a, b: a | b, (F.col("row_key") == key for key in keys), F.lit(False)))


def flag_existing(df: DataFrame, table: DataFrame, keys: list[str], name: str = "exists") -> DataFrame:
    present = table.select(*keys).distinct().withColumn(name, F.lit(True))
    return df.join(present, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def scan_key_range(table: DataFrame, start: str, stop: str, key: str = "row_key") -> DataFrame:
    """Rows with start <= key < stop in UTF-8 byte order (empty stop: no upper bound).

    Spark compares strings by their UTF-8 bytes, so the range is a plain
    predicate that Parquet min/max statistics can prune.
    """
    cond = F.col(key) >= F.lit(start)
    if stop:
        cond = cond & (F.col(key) < F.lit(stop))
    return table.where(cond)


def scan_key_regex(table: DataFrame, pattern: str, key: str = "row_key") -> DataFrame:
    return table.where(F.col(key).rlike(pattern))


def delete_rows(table: DataFrame, keys_df: DataFrame | None = None, pattern: str | None = None,
                key: str = "row_key") -> DataFrame:
    """Remove whole rows by key set and/or key pattern."""
    out = table
    if keys_df is not None:
        out = out.join(keys_df.select(key).distinct(), key, "left_anti")
    if pattern is not None:
        out = out.where(~F.col(key).rlike(pattern))
    return out


def delete_cells(cells: DataFrame, targets: list[tuple[str, str]], row_keys: DataFrame | None = None) -> DataFrame:
    """Remove every version of the named (family, qualifier) cells, optionally only for some keys."""
    hit = reduce(lambda a, b: a | b, [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in targets])
    if row_keys is None:
        return cells.where(~hit)
    marked = cells.join(row_keys.select("row_key").distinct().withColumn("_t", F.lit(True)), "row_key", "left")
    return marked.where(~(hit & F.col("_t").isNotNull())).drop("_t")
