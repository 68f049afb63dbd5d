"""Streaming jobs over the text feeds: added totals, running totals, word
counters and the cumulative A/B test."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagekit.operators.stats import welch_t
from usagekit.plans.feeds import parse_trials, valid_amounts, word_counts
from usagekit.sources.files import stream_text
from usagekit.streaming.sinks import ending, read_batches, write_batch

TOTAL_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("total", T.LongType())])
WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def stream_feed(spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1) -> DataFrame:
    """Feed lines from text files that arrive in ``folder/batch_no=N/``, at most ``files_per_batch`` at a time.

    Text files don't number their lines, so line_id is null.
    """
    lines = stream_text(spark, folder, files_per_batch, partitions="batch_no INT")
    return lines.select(F.lit(None).cast("bigint").alias("line_id"), F.lit(feed).alias("feed"), "batch_no", F.col("value").alias("line"))


def start_add_totals(lines: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Sum each micro-batch of amount lines per name and store it as that batch's delta."""
    sink = os.path.join(work_dir, "deltas")

    def add(batch: DataFrame, batch_id: int) -> None:
        am = valid_amounts(batch.where(F.col("feed") == "amounts"))
        write_batch(am.groupBy("name").agg(F.sum("amount").alias("total")), sink, batch_id)

    return _start(lines, add, os.path.join(work_dir, "checkpoint"), available_now)


def read_added_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Totals held in the sink: the sum of every batch's deltas (each batch counted once)."""
    deltas = read_batches(spark, os.path.join(work_dir, "deltas"), TOTAL_SCHEMA)
    return deltas.groupBy("name").agg(F.sum("total").cast("bigint").alias("total"))


def start_running_totals(lines: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """All-time sums per name kept in checkpointed streaming state; each batch overwrites the names it changed."""
    am = valid_amounts(lines.where(F.col("feed") == "amounts"))
    totals = am.groupBy("name").agg(F.sum("amount").alias("total"))
    sink = os.path.join(work_dir, "totals")
    return _start(totals, lambda df, bid: write_batch(df, sink, bid), os.path.join(work_dir, "checkpoint"),
                  available_now, mode="update")


def read_running_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The sink's current value per name: the one written by the latest batch."""
    rows = read_batches(spark, os.path.join(work_dir, "totals"), TOTAL_SCHEMA)
    latest = rows.groupBy("name").agg(F.max(F.struct("batch_id", "total")).alias("r"))
    return latest.select("name", F.col("r.total").cast("bigint").alias("total"))


def start_word_counters(lines: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count each micro-batch's words into per-batch increments of one counter per word."""
    sink = os.path.join(work_dir, "increments")

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch.where(F.col("feed") == "words")).select("word", "n")
        write_batch(counts, sink, batch_id)

    return _start(lines, add, os.path.join(work_dir, "checkpoint"), available_now)


def read_word_counters(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current word counters: the sum of every batch's increments."""
    inc = read_batches(spark, os.path.join(work_dir, "increments"), WORD_SCHEMA)
    return inc.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


# ------------------------------------------------------------ cumulative A/B test

MOMENT_SCHEMA = T.StructType([
    T.StructField("batch_no", T.IntegerType()), T.StructField("treated", T.BooleanType()),
    T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()), T.StructField("spread", T.DoubleType()),
])


ALPHA = 0.05
MAX_BATCHES = 12


def start_ab_test(lines: DataFrame, work_dir: str, alpha: float = ALPHA, max_batches: int = MAX_BATCHES,
                  available_now: bool = True) -> StreamingQuery | None:
    """Run the test on arriving trial lines until a difference is significant or ``max_batches`` have been read.

    The query then ends itself; a later start does nothing and returns None.
    Each micro-batch stores the count, mean and centred sum of squares of the
    trial values per data batch and group. These merge exactly, so the
    cumulative test after any data batch follows from what is stored. A data
    batch should arrive within one micro-batch, since the test is made after
    each of them.
    """
    sink = os.path.join(work_dir, "moments")

    def decided(spark: SparkSession) -> bool:
        tested = read_ab_test(spark, work_dir, alpha, max_batches)   # max_batches rows at most
        found = tested.agg(F.count(F.lit(1)).alias("n"), F.min("p_value").alias("p")).first()
        return found["n"] >= max_batches or (found["p"] is not None and found["p"] < alpha)

    def add(batch: DataFrame, batch_id: int) -> bool:
        tr = parse_trials(batch.where(F.col("feed") == "trials"))
        mom = tr.groupBy("batch_no", "treated").agg(
            F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("x").alias("mean"),
            (F.var_pop("x") * F.count("x")).alias("spread"))
        # Every data batch seen counts as processed, even one without trial lines.
        seen = batch.select("batch_no").distinct().select(
            "batch_no", F.lit(None).cast("boolean").alias("treated"), F.lit(0).cast("bigint").alias("n"),
            F.lit(0.0).alias("mean"), F.lit(0.0).alias("spread"))
        write_batch(mom.unionByName(seen), sink, batch_id)
        return decided(batch.sparkSession)

    if decided(lines.sparkSession):
        return None
    on_batch, register = ending(add)
    return register(_start(lines, on_batch, os.path.join(work_dir, "checkpoint"), available_now))


def read_ab_test(spark: SparkSession, work_dir: str, alpha: float = ALPHA, max_batches: int = MAX_BATCHES) -> DataFrame:
    """One row per data batch with the cumulative Welch test, up to the first p < alpha or max_batches."""
    mom = read_batches(spark, os.path.join(work_dir, "moments"), MOMENT_SCHEMA)
    # Sums are taken around the overall mean: large values would else drown their variance.
    # The window holds a few rows per data batch.
    every = Window.partitionBy()
    total, count = F.sum(F.col("n") * F.col("mean")).over(every), F.sum("n").over(every)
    off = F.col("mean") - F.col("centre")
    mom = mom.withColumn("centre", F.when(count > 0, total / count).otherwise(0.0)).select(
        "batch_no", "treated", "n", "centre", (F.col("n") * off).alias("s"),
        (F.col("spread") + F.col("n") * off * off).alias("ss"))
    per = mom.groupBy("batch_no", "centre").agg(
        *[F.sum(F.when(F.col("treated") == g, F.col(c)).otherwise(0)).alias(f"{c}_{k}")
          for g, k in ((True, "t"), (False, "c")) for c in ("n", "s", "ss")])
    # One row per data batch: a window over the batch sequence is bounded by the batch count.
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select("batch_no", "centre", *[F.sum(c).over(w).alias(c) for c in per.columns[2:]])
    stats = cum.select(
        "batch_no", F.col("n_t").cast("bigint").alias("n_treat"), F.col("n_c").cast("bigint").alias("n_ctrl"),
        (F.col("centre") + F.col("s_t") / F.col("n_t")).alias("mean_treat"),
        (F.col("centre") + F.col("s_c") / F.col("n_c")).alias("mean_ctrl"),
        F.when(F.col("n_t") >= 2, (F.col("ss_t") - F.col("s_t") ** 2 / F.col("n_t")) / (F.col("n_t") - 1))
        .alias("var_treat"),
        F.when(F.col("n_c") >= 2, (F.col("ss_c") - F.col("s_c") ** 2 / F.col("n_c")) / (F.col("n_c") - 1))
        .alias("var_ctrl"))
    tested = welch_t(stats).withColumn("_k", F.row_number().over(Window.orderBy("batch_no")))
    hit = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    first_hit = F.min(F.when(hit, F.col("_k"))).over(Window.partitionBy())
    rows = F.max("_k").over(Window.partitionBy())
    last = F.least(F.coalesce(first_hit, F.lit(max_batches)), F.lit(max_batches), rows)
    out = tested.withColumn("_last", last).where(F.col("_k") <= F.col("_last"))
    return out.select("batch_no", "n_treat", "n_ctrl", "mean_treat", "mean_ctrl", "t", "df", "p_value",
                      (F.col("_k") == F.col("_last")).alias("stop"))
