"""Streams over the report topic: active users kept in state, counter lookups and SQL on each batch.

Records arrive as (topic_partition, msg_offset, arrival_ts, value) rows. Every
micro-batch writes its rows under ``batch_id=N``, so a replayed batch only
rewrites its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagekit.functions.columns import blank_label, row_key, try_long
from usagekit.operators.keyed import latest_cells
from usagekit.operators.records import POSITION
from usagekit.plans.usage import (METRIC_COLUMNS, ORDER, USER, daily_active, day_firsts, first_hour_active, hour_firsts,
                                  hourly_active, kept_reports, metric_rows)
from usagekit.streaming.sinks import read_batches, write_batch
from usagekit.streaming.versions import Table, VersionedTables

HOUR_FIRST_SCHEMA = T.StructType([
    T.StructField("app_key", T.StringType()), T.StructField("pkg_id", T.StringType()),
    T.StructField("client_id_md5", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("hour", T.StringType()), T.StructField("report_time", T.TimestampNTZType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("app_version", T.StringType()), T.StructField("app_channel", T.StringType()),
    T.StructField("client_id", T.StringType()),
])


# ------------------------------------------------------------ stateful active users


def start_active_users(stream: DataFrame, work_dir: str, delay: str = "24 hours",
                       available_now: bool = True) -> StreamingQuery:
    """Hourly first reports per user kept in streaming state, evicted once the watermark passes the hour.

    Update mode emits each changed (user, hour) minimum; every micro-batch
    writes those rows under its batch id, and readers take the minimum again.
    """
    kept = kept_reports(stream, distinct=False).withColumn("_event", F.col("report_time").cast("timestamp"))
    firsts = (kept.withWatermark("_event", delay)
              .groupBy(*USER, "day", "hour", F.window("_event", "1 hour"))
              .agg(F.min(F.struct(*ORDER, "app_version", "app_channel")).alias("f"))
              .select(*USER, "day", "hour", "f.*"))
    sink = os.path.join(work_dir, "active_hour_firsts")
    writer = (firsts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, sink, bid))
              .option("checkpointLocation", os.path.join(work_dir, "active_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_active_users(spark: SparkSession, work_dir: str) -> DataFrame:
    """active_user (HH, all) and active_user_uniq rows from the streamed hourly firsts."""
    schema = T.StructType([f for f in HOUR_FIRST_SCHEMA.fields if f.name != "client_id"])
    hours = hour_firsts(read_batches(spark, os.path.join(work_dir, "active_hour_firsts"), schema).drop("batch_id"))
    days = day_firsts(hours)
    parts = [
        metric_rows(hourly_active(hours), "active_user", "users", "hour"),
        metric_rows(daily_active(days), "active_user", "users", F.lit("all")),
        metric_rows(first_hour_active(days), "active_user_uniq", "users", "hour"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(*METRIC_COLUMNS)


# ------------------------------------------------------------ stream-static lookup


def prior_counter_key(days_back: int = 28):
    """Store key of the active-user day counter of the same dims ``days_back`` days earlier."""
    prior_day = F.date_format(F.date_sub(F.col("day"), days_back), "yyyy-MM-dd")
    return row_key("app_key", F.lit("active_user"), prior_day, "pkg_id", "app_version", "app_channel")


def counter_snapshots(work_dir: str) -> VersionedTables:
    """The day counters that the lookup joins to reports, ready for use: one row per store key."""
    schema = T.StructType([T.StructField("prior_key", T.StringType()), T.StructField("prior_users", T.LongType())])
    return VersionedTables(os.path.join(work_dir, "counters"), {"day_counters": Table(schema, lambda rows: rows)})


def publish_counters(cells: DataFrame, work_dir: str, version: int) -> None:
    """Take the current day counters from the store's ``cells`` once, for all micro-batches until the next version."""
    current = latest_cells(cells.where((F.col("family") == "d") & (F.col("qualifier") == "all")))
    counters = current.select(F.col("row_key").alias("prior_key"), try_long("value").alias("prior_users"))
    counter_snapshots(work_dir).replace(cells.sparkSession, version, {"day_counters": counters})


def start_counter_lookup(stream: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Attach the stored prior-period day counter to each streamed kept report.

    Every micro-batch uses the counters that :func:`publish_counters` wrote
    last, so they can be renewed while the stream runs.
    """
    sink, snapshots = os.path.join(work_dir, "with_counters"), counter_snapshots(work_dir)
    keyed = kept_reports(stream, distinct=False).select(*POSITION, prior_counter_key().alias("prior_key"))

    def join(batch: DataFrame, batch_id: int) -> None:
        counters = snapshots.read(batch.sparkSession, "day_counters")
        write_batch(batch.join(counters, "prior_key", "left").select(*POSITION, "prior_key", "prior_users"), sink, batch_id)

    writer = keyed.writeStream.foreachBatch(join).option("checkpointLocation", os.path.join(work_dir, "counters_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_counter_lookup(spark: SparkSession, work_dir: str) -> DataFrame:
    """Streamed reports with their prior-period counters, as written so far."""
    schema = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                           T.StructField("msg_offset", T.LongType()),
                           T.StructField("prior_key", T.StringType()), T.StructField("prior_users", T.LongType())])
    return read_batches(spark, os.path.join(work_dir, "with_counters"), schema).drop("batch_id").distinct()


# ------------------------------------------------------------ per-batch SQL

# Reports per day, hour and labelled dimensions of one micro-batch alone.
BATCH_DIMENSION_SQL = """
SELECT to_date(report_time) AS day, lpad(CAST(hour(report_time) AS STRING), 2, '0') AS hour,
       app_key, pkg_id, app_version, app_channel, device_type, count(*) AS reports
FROM reports_batch
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


def _batch_sql(batch: DataFrame, batch_id: int, sql: str, view: str, sink: str) -> None:
    batch.distinct().createOrReplaceTempView(view)   # copies of a delivery share their position
    write_batch(batch.sparkSession.sql(sql), sink, batch_id)


def start_batch_sql(stream: DataFrame, work_dir: str, sql: str = BATCH_DIMENSION_SQL,
                    view: str = "reports_batch", available_now: bool = True) -> StreamingQuery:
    """Run SQL on each micro-batch of valid reports alone and append its rows under the batch id."""
    from usagekit.functions.columns import parse_time
    from usagekit.operators.records import report_records
    recs = report_records(stream, ["reportTime", "appKey", "pkgId", "appVersion", "appChannel", "deviceType"],
                          [], distinct=False)
    valid = recs.select(
        *POSITION, parse_time("reportTime").alias("report_time"),
        *[blank_label(k).alias(v) for k, v in (("appKey", "app_key"), ("pkgId", "pkg_id"),
                                                ("appVersion", "app_version"), ("appChannel", "app_channel"),
                                                ("deviceType", "device_type"))]).where("report_time IS NOT NULL")
    sink = os.path.join(work_dir, "batch_sql")
    writer = (valid.writeStream.foreachBatch(lambda df, bid: _batch_sql(df, bid, sql, view, sink))
              .option("checkpointLocation", os.path.join(work_dir, "batch_sql_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_batch_sql(spark: SparkSession, work_dir: str) -> DataFrame:
    """All rows the per-batch SQL produced, with their batch ids."""
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("hour", T.StringType()),
                           *[T.StructField(c, T.StringType()) for c in
                             ("app_key", "pkg_id", "app_version", "app_channel", "device_type")],
                           T.StructField("reports", T.LongType())])
    return read_batches(spark, os.path.join(work_dir, "batch_sql"), schema)
