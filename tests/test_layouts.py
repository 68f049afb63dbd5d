"""Tables laid out so that joins and lookups touch less: read from the physical plans."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagekit.operators.keyed import read_keys, write_cells
from usagekit.sources.files import load_fields_table, read_fields, write_fields


@pytest.fixture()
def plain_joins(spark):
    """Sort-merge joins and plans that are final before they run."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_every_text_survives_a_line(spark, scratch):
    # Invented texts with everything that ends a field or a line.
    texts = ["plain", "", None, "null", "\\N", "a\tb", "two\nlines\r\n", "\\t is no tab", "\\", "\\\\s", "\"quoted\"", " x ", " é"]
    rows = [(k, text, texts[-k - 1]) for k, text in enumerate(texts)]
    path = os.path.join(scratch, "fields")
    write_fields(spark.createDataFrame(rows, "k INT, a STRING, b STRING"), path, ["k", "a", "b"])
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    assert sorted(map(tuple, read_fields(spark, path, schema).collect())) == rows


def test_bucketed_tables_join_without_a_shuffle(spark, scratch, plain_joins):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
    tables = []
    for factor in (1, 10):
        path = os.path.join(scratch, str(factor))
        write_fields(spark.range(50).select(F.col("id").cast("string").alias("key"), (F.col("id") * factor).alias("n")), path, ["key", "n"])
        name = f"numbers_{uuid.uuid4().hex[:12]}"
        for _ in range(2):   # loaded twice, held once
            tables.append(load_fields_table(spark, path, name, schema, ["key"], buckets=4))
    joined = tables[1].join(tables[3].withColumnRenamed("n", "m"), "key")
    assert exchanges(joined) == 0
    assert joined.agg(F.count("*"), F.sum("n"), F.sum("m")).first()[:] == (50, 1225, 12250)


def test_lookups_read_few_rows(spark, scratch, plain_joins):
    path = os.path.join(scratch, "cells")
    cells = spark.range(8000).select(F.format_string("app#%05d", F.col("id") * 2).alias("row_key"), F.lit("d").alias("family"),
                                     F.lit("all").alias("qualifier"), F.lit(1).cast("long").alias("version"), F.lit("7").alias("value"))
    write_cells(cells, path, files=8)

    def rows_read(keys):
        found = read_keys(spark.read.parquet(path), keys)
        assert found._jdf.count() == len([key for key in keys if int(key[4:]) % 2 == 0])
        plan = found._jdf.queryExecution().executedPlan()
        list(plan.executeCollect())
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert 0 < rows_read(["app#00500"]) <= 1100
    assert rows_read(["app#00501"]) == 0   # within a file's range, ruled out by its Bloom filter
    assert rows_read(["app#00500", "app#15000"]) <= 2200
