"""Stages of the corpus pipeline: what they drop, and columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from usagekit.llm.risk import COUNTS, RULES

CLASHING = ["score", "statistics", "_statistics", "_doc", "fingerprint", "component_id", "first_of_group", "fp", "row", "_row", "_first", "first",
            "given", "document", "kept", "base_failed", "stratum", "max_symbols", "_lang", "_doc_id", "_text", "_body", "_words", "_lines",
            "_mark", "mark", "term", "pos", "n_hit", "contaminated", *COUNTS, *RULES]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: plain ones, a copy, shouted junk, one with a benchmark passage, and odd rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = "seven grey herons waited beside the frozen lock while nobody spoke"

    def plain(seed):
        return " ".join(f"{word}{(seed * 7 + k * k) % 97}" for k in range(30) for word in ("river", "stone", "light"))

    rows = [(k, plain(k), "en", "web", 1) for k in range(40)]
    rows += [(40, plain(3), "en", "web", 1), (41, f"{plain(50)} {passage} {plain(51)}", "en", "web", 1)]
    rows += [(42 + k, "BUY NOW ### $$$ " * 30, "en", "web", 1) for k in range(5)] + [(60, None, None, None, None), (None, "", "de", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, 0) for k in range(42)] + [(42 + k, 0, 0) for k in range(5)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


DROPPED = {"keep_good": {42, 43, 44, 45, 46}, "keep_regular": {42, 43, 44, 45, 46, 60, None}, "keep_distinct": {40, 43, 44, 45, 46, None},
           "keep_uncontaminated": {41}}


@pytest.mark.parametrize("stage", DROPPED)
def test_stages_keep_columns_whatever_their_names(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    wide = docs.select("*", *(F.concat(F.lit(f"{name} "), F.coalesce("source", F.lit("-"))).alias(name) for name in CLASHING))
    kept = getattr(corpus_pipeline, stage)(spark, wide, tables)
    assert kept.columns == wide.columns
    rows = kept.collect()
    before = {row.doc_id: row for row in wide.collect()}
    assert all(row == before[row.doc_id] for row in rows)
    gone = set(before) - {row.doc_id for row in rows}
    assert DROPPED[stage] - {60, None} <= gone <= DROPPED[stage] | {60, None}
    if stage != "keep_good":
        assert gone == DROPPED[stage]


def test_an_empty_table_passes_all_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for stage in DROPPED:
        assert getattr(corpus_pipeline, stage)(spark, docs, tables).count() == 0
