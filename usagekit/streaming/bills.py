"""Streaming bill-detail ETL: parse, quarantine, append per batch, resume from a checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagekit.operators.records import POSITION, parse_records
from usagekit.plans.bills import BILL_DETAIL_COLUMNS, bill_details
from usagekit.schemas import ACTION_SCHEMA
from usagekit.streaming.sinks import has_rows, read_batches, write_batch

BILL_DETAIL_SCHEMA = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                                   T.StructField("msg_offset", T.LongType())]
                                  + [T.StructField(c, T.StringType()) for c in BILL_DETAIL_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                                  T.StructField("msg_offset", T.LongType()), T.StructField("value", T.StringType())])


def start_bill_etl(stream: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's bill-detail rows, however late its records are.

    Copies of a record share its position; the readers return one of them.
    """
    parsed = parse_records(stream, ACTION_SCHEMA, keep=[*POSITION, "arrival_ts", "value"])
    details, rejected = os.path.join(work_dir, "bill_detail"), os.path.join(work_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not has_rows(batch):
                return
            write_batch(bill_details(batch.where("is_object")), details, batch_id)
            write_batch(batch.where("NOT is_object").select(*POSITION, "value"), rejected, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bill_details(spark: SparkSession, work_dir: str) -> DataFrame:
    """The bill-detail table written by the stream so far."""
    return read_batches(spark, os.path.join(work_dir, "bill_detail"), BILL_DETAIL_SCHEMA).drop("batch_id").distinct()


def read_bill_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Records the stream set aside as not JSON objects."""
    return read_batches(spark, os.path.join(work_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch_id").distinct()
