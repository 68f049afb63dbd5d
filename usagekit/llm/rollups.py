"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes adds its documents with sign +1 and takes back earlier ones
with -1; a revised count is both. Each batch is summed before it is stored, and
totals are sums over batches, so nothing is ever counted again. A batch counts
once, however often it is sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm.storage import ship_package
from usagekit.llm.wavelet import _encoder

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, definition: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of each row of ``docs``; a null text has no tokens."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part, _, sizes in encoder.encode(batch):
                names = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sizes, pa.int64())], [*names, "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"), F.lit(tokenizer).alias("tokenizer"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint")


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Replace counts by others, which may have other keys."""
    return deleted(before).union(inserted(after))


def _committed(spark: SparkSession, store: str) -> DataFrame:
    """The attempt that counts for each batch: the first that was committed."""
    schema = "batch_id string, attempt string, at timestamp"
    try:
        log = spark.read.schema(schema).parquet(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "batch_id string, attempt string")
    return log.groupBy("batch_id").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))


def commit_batch(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> bool:
    """Add ``changes`` (source, lang, tokenizer, sign, n_tokens) to the store; False if the batch is there already.

    The sums are written first and count only once the commit log names them.
    A run that fails in between leaves sums that nobody reads; send the batch again.
    """
    if not _committed(spark, store).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("n_tokens"))
    sums.where("n_docs != 0 or n_tokens != 0").withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store}/sums")
    entry = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
    entry.write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer. A null source or language is a key of its own.

    Keys without documents are left out; a store without batches is empty.
    """
    schema = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, attempt string"
    committed = _committed(spark, store)
    if committed.isEmpty():
        return spark.createDataFrame([], schema).drop("attempt")
    sums = spark.read.schema(schema).parquet(f"{store}/sums").join(committed, "attempt", "left_semi")
    return sums.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0")
