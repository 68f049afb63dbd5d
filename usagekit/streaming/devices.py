"""The device-hour table kept current from a stream of app events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagekit.streaming.versions import Table, VersionedTables

# Events per device, day and hour of one micro-batch alone.
BATCH_SQL = """
SELECT device_id, to_date(enter_time) AS day, concat('d', lpad(CAST(hour(enter_time) AS STRING), 2, '0')) AS hour_code, count(*) AS events
FROM {events} WHERE enter_time IS NOT NULL GROUP BY ALL
"""
SCHEMA = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("hour_code", T.StringType()), T.StructField("events", T.LongType())])


def _tables(folder: str) -> VersionedTables:
    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("device_id", "day", "hour_code").agg(F.sum("events").alias("events"))

    return VersionedTables(os.path.join(folder, "tables"), {"device_hours": Table(SCHEMA, added)})


def start_device_hours(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Add each micro-batch's counts to the table in ``folder``; a replayed batch adds nothing."""
    tables = _tables(folder)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables.extend(spark, batch_id, {"device_hours": spark.sql(BATCH_SQL, events=batch)})

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_device_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Events per device, day and hour code so far."""
    return _tables(folder).read(spark, "device_hours")
