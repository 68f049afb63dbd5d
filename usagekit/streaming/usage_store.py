"""The usage store fed by the report stream: counters, user registry and package dictionary.

The report topic arrives as a stream of (topic_partition, msg_offset,
arrival_ts, value) rows, in any order and however late a partition is. A
batch's first reports per user and hour, day and overall are compared with the
stored ones. Those that come earlier become signed counter changes, so that a
late report moves a user's count to where it belongs. All tables of the store
switch to the new version together; stops, restarts and replayed batches don't
change them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagekit.functions.columns import hour_text
from usagekit.operators.keyed import columns_to_cells
from usagekit.operators.records import POSITION, parse_records
from usagekit.plans.reports import rejection_reason
from usagekit.plans.store import added_counters
from usagekit.plans.usage import (DIMS, METRIC_COLUMNS, ORDER, USER, day_firsts, hour_firsts, kept_fields,
                                  kept_from_records, metrics_from_firsts, package_firsts, registry_rows, start_hourly,
                                  user_firsts)
from usagekit.schemas import report_schema
from usagekit.streaming.versions import Table, VersionedTables

CARRY = ("client_id",)
EXTRA = {"clientId": "client_id", "appName": "app_name", "deviceType": "device_type"}
REGISTRY_COLUMNS = ["row_key", *USER, "client_id", "reg_date", "app_version", "app_channel"]
DICTIONARY_COLUMNS = ["pkg_id", "app_name", "app_platform", "product_key"]

TYPES = {"day": T.DateType(), "reg_date": T.DateType(), "report_time": T.TimestampNTZType(), "msg_offset": T.LongType(),
         "topic_partition": T.IntegerType(), "value": T.LongType(), "starts": T.LongType()}


def _schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, TYPES.get(name, T.StringType())) for name in names])


def _earliest(keys: list[str], *others: str) -> Table:
    """A table that keeps, for each key, the row of the smallest report."""

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min(F.struct(*ORDER, *others)).alias("first")).select(*keys, "first.*")

    return Table(_schema(*keys, *ORDER, *others), merged)


def _summed(rows: DataFrame) -> DataFrame:
    keys = METRIC_COLUMNS[:-1]
    return rows.groupBy(*keys).agg(F.sum("value").alias("value")).where("value != 0")


QUARANTINE = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
                           T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])
TABLES = {
    "counters": Table(_schema(*METRIC_COLUMNS), _summed),
    "users": _earliest(USER, *(c for c in REGISTRY_COLUMNS if c not in USER)),
    "packages": _earliest(["pkg_id"], *DICTIONARY_COLUMNS[1:]),
    "quarantine": Table(QUARANTINE, DataFrame.distinct),
    # What the counters are derived from.
    "hours": _earliest([*USER, "day", "hour"], "app_version", "app_channel", *CARRY),
    "launches": Table(_schema(*POSITION, *DIMS, "day", "bucket", "starts"), DataFrame.distinct),
}


def usage_tables(folder: str, parts_merged: int = 8) -> VersionedTables:
    """The tables of a usage store: TABLES, in ``folder``."""
    return VersionedTables(os.path.join(folder, "tables"), TABLES, parts_merged)


def _moves(firsts: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The first reports of a batch that are new or earlier than the stored ones, with ``change`` 1.

    Stored ones that they replace follow with ``change`` -1.
    """
    names = [name for name in firsts.columns if name not in keys]
    new, old = (rows.select(*keys, F.struct(F.lit(change).alias("change"), *names).alias(side))
                for rows, change, side in ((firsts, 1, "new"), (stored, -1, "old")))
    order = {side: F.struct(*(f"{side}.{name}" for name in ORDER)) for side in ("new", "old")}
    moved = new.join(old, keys, "left").where(F.col("old").isNull() | (order["new"] < order["old"]))
    return moved.select(*keys, F.explode(F.array("new", "old")).alias("first")).where("first IS NOT NULL").select(*keys, "first.*")


def update_store(batch: DataFrame, batch_id: int, tables: VersionedTables, registry: DataFrame, packages: DataFrame) -> None:
    """Bring the store up to date with one micro-batch of records.

    Users in ``registry`` and packages in ``packages``, with which the store
    started, never change. Copies of a record count once, in whichever batches
    they arrive.
    """
    spark = batch.sparkSession
    if tables.holds(spark, batch_id):
        return
    held = []

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return df

    try:
        decoded = parse_records(batch, report_schema(kept_fields(EXTRA), ["starts"]), keep=[*POSITION, "arrival_ts", "value"])
        # Only rejected records need their text again, so that of all others isn't held.
        decoded = decoded.withColumn("reason", rejection_reason())
        decoded = hold(decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
        if decoded.isEmpty():
            return
        kept = kept_from_records(decoded.where("is_object"), EXTRA, ["starts"])
        new_hours = hold(hour_firsts(kept, CARRY))
        new_users = hold(user_firsts(new_hours, CARRY).join(registry.select(*USER), USER, "left_anti"))

        # Reports have their copies and move first reports only on their own days, so rows of other days are not read.
        first_day, last_day = new_hours.agg(F.min("day"), F.max("day")).first()

        def same_days(name: str) -> DataFrame:
            return tables.rows(spark, name).where(F.col("day").between(first_day, last_day))

        launched = kept.where(F.size("starts") > 0).select(*POSITION, *DIMS, "day", "starts").distinct()
        launches = hold(start_hourly(launched, POSITION).join(same_days("launches").select(*POSITION), POSITION, "left_anti"))
        old_hours = hold(TABLES["hours"].merged(same_days("hours").join(new_hours, [*USER, "day"], "left_semi")))
        old_users = TABLES["users"].merged(tables.rows(spark, "users").join(new_users, USER, "left_semi")).withColumn(
            "day", F.col("reg_date")).withColumn("hour", hour_text("report_time"))
        hours = hold(_moves(new_hours, old_hours, [*USER, "day", "hour"]))
        days = _moves(day_firsts(new_hours), day_firsts(old_hours), [*USER, "day"])
        users = hold(_moves(new_users, old_users, USER))

        starts = launches.groupBy(*DIMS, "day", "bucket").agg(F.sum("starts").alias("starts"))
        # Registered users are no longer among the new ones.
        counters = metrics_from_firsts(hours, days, users, starts, registry.where("false"), "change")
        tables.extend(spark, batch_id, {
            "counters": _summed(counters),
            "users": registry_rows(users.where("change = 1")),
            "packages": package_firsts(kept).join(packages.select("pkg_id"), "pkg_id", "left_anti"),
            "quarantine": decoded.where("reason IS NOT NULL").select(*POSITION, "value", "reason"),
            "hours": hours.where("change = 1"),
            "launches": launches,
        })
    finally:
        for df in held:
            df.unpersist()


def start_usage_store(stream: DataFrame, folder: str, registry: DataFrame, packages: DataFrame, parts_merged: int = 8,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the store in ``folder`` current from a stream of report records; a later start resumes where it stopped."""
    tables = usage_tables(folder, parts_merged)
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: update_store(batch, batch_id, tables, registry, packages))
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The usage counters of all reports so far."""
    return usage_tables(folder).read(spark, "counters").select(*METRIC_COLUMNS)


def read_registry(spark: SparkSession, folder: str, registry: DataFrame) -> DataFrame:
    """The registry that the store started with and every user it has added."""
    return registry.select(*REGISTRY_COLUMNS).unionByName(usage_tables(folder).read(spark, "users").select(*REGISTRY_COLUMNS))


def read_dictionary(spark: SparkSession, folder: str, packages: DataFrame) -> DataFrame:
    """The package dictionary that the store started with and every package it has added."""
    return packages.select(*DICTIONARY_COLUMNS).unionByName(usage_tables(folder).read(spark, "packages").select(*DICTIONARY_COLUMNS))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records, each with the first reason."""
    return usage_tables(folder).read(spark, "quarantine")


def read_store(spark: SparkSession, folder: str, cells: DataFrame, registry: DataFrame, packages: DataFrame) -> DataFrame:
    """The whole store as (table_name, row_key, qualifier, value as text); nulls have no row.

    ``cells`` holds the counters that the store started with.
    """
    counters = added_counters(cells, read_metrics(spark, folder))
    keyed = read_dictionary(spark, folder, packages).withColumnRenamed("pkg_id", "row_key")
    parts = [
        columns_to_cells(read_registry(spark, folder, registry), "row_key", "users", REGISTRY_COLUMNS[4:], 0),
        columns_to_cells(keyed, "row_key", "packages", DICTIONARY_COLUMNS[1:], 0),
    ]
    out = counters.select(F.lit("metrics").alias("table_name"), "row_key", "qualifier", F.col("counter").cast("string").alias("value"))
    for part in parts:
        out = out.unionByName(part.select(F.col("family").alias("table_name"), "row_key", "qualifier", "value"))
    return out
