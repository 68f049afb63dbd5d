"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the rows that its predecessor kept. A stage is called with
(spark, docs, tables_dir), where the folder holds the labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm import bpe, fourier, postings, risk, simhash
from usagekit.llm.storage import saved
from usagekit.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one column ``document``, beside those that the stages read: no name of an operator's can clash."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "lang", "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A null text is scored as an empty one. Copies of a text get the same score
    and stay or go together. Without any label all documents stay.
    """
    scored = fourier.score_documents(_packed(docs), read_table(spark, tables_dir, "labels"), ["document"])
    return scored.where(F.col("score") >= fourier.THRESHOLD).select("document.*")


def keep_regular(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them.

    Copies of a text in one language stay or go together; a null language is
    one of its own.
    """
    judged = risk.judge(_packed(docs), read_table(spark, tables_dir, "labels"), ["document"])
    return judged.where("kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    That is one with the smallest doc_id; of rows that repeat this id one
    stays, and rows without an id come last. All texts without words, null
    ones too, form one group.
    """
    return simhash.near_duplicates(_packed(docs), ["document"]).where("first_of_group").select("document.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts hold none.

    Whether a text does depends on the text alone, so its hash stands for it
    where ids are missing or repeated, and copies go together.
    """
    mark = F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark")
    found = postings.contamination(docs.select(mark, "text"), read_table(spark, tables_dir, "benchmark"), ["mark"])
    found = saved(found.where("contaminated").select("mark").distinct(), "contaminated")
    return _packed(docs).select("document", mark).join(found, "mark", "left_anti").select("document.*")


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids, with the digest of what they decode to.

    A null or empty text has no ids. Every row stays, copies too. Columns
    already named token_ids or decoded_sha256 are replaced.
    """
    return bpe.encode_documents(docs, bpe.tokenizer_text())


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
