"""Batch-keyed sinks: idempotent per micro-batch, combined on read."""

from __future__ import annotations

import os
import threading
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def batch_path(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch_id={batch_id}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(sink, batch_id))


def has_rows(batch: DataFrame) -> bool:
    """False for the no-data batches a stream runs only to advance its watermark."""
    return not batch.isEmpty()


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before ``before``), with ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", sink).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)   # no batch has written yet
    return df.where(F.col("batch_id") < before) if before is not None else df


def ending(step: Callable[[DataFrame, int], bool]) -> tuple[Callable[[DataFrame, int], None], Callable[[StreamingQuery], StreamingQuery]]:
    """A ``foreachBatch`` function and a function to pass its query through, so that the query can end itself.

    It ends when ``step`` returns true for a batch; the next one is not read.
    That last batch may run once more if the query is started again.
    """
    known, queries = threading.Event(), []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not step(batch, batch_id):
            return
        known.wait()
        # stop() waits for this batch, so it needs a thread of its own. The batch stays open until the stop has begun.
        threading.Thread(target=queries[0].stop, daemon=True).start()
        while queries[0].isActive:
            time.sleep(0.02)

    def register(query: StreamingQuery) -> StreamingQuery:
        queries.append(query)
        known.set()
        return query

    return on_batch, register


def run_to_end(query: StreamingQuery | None) -> None:
    """Wait for an available-now query to consume everything, surfacing its error; without a query there is nothing to do."""
    if query is None:
        return
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
