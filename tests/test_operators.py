"""Generic operators, sources and sinks on small inputs built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagekit.operators import keyed
from usagekit.sources import files


def test_keyed_lookups_and_deletes(spark):
    t = spark.createDataFrame([("r1", "d", "00", 1, "5"), ("r1", "m", "updated_by", 1, "job"),
                               ("r2", "d", "00", 1, "7"), ("r2", "d", "00", 2, "8")],
                              "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING")
    keys = spark.createDataFrame([("r2",), ("r9",)], "row_key STRING")
    assert keyed.lookup_keys(t, keys, ["row_key"]).count() == 2
    flags = {r.row_key: r.exists for r in keyed.flag_existing(keys, t, ["row_key"]).collect()}
    assert flags == {"r2": True, "r9": False}
    assert keyed.delete_rows(t, keys_df=keys).select("row_key").distinct().count() == 1
    assert keyed.delete_cells(t, [("m", "updated_by")]).count() == 3
    only_r2 = keyed.delete_cells(t, [("d", "00")], spark.createDataFrame([("r2",)], "row_key STRING"))
    assert only_r2.count() == 2
    assert keyed.insert_absent(t.select("row_key").distinct(), keys, ["row_key"]).count() == 3


def test_text_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, "x")], "k STRING, n INT, s STRING")
    path = os.path.join(scratch, "lines")
    files.write_text(df, path, ["k", "n", "s"], sep="\t", single_file=True)
    files.append_text(df.limit(1), path, ["k", "n", "s"])
    lines = sorted(r.value for r in files.read_text(spark, path).collect())
    assert lines == ["a\t1\t", "a\t1\t", "b\t2\tx"]
    typed = files.parse_delimited(files.read_text(spark, path), "value", "\t",
                                  T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())]))
    assert sorted(r.n for r in typed.collect()) == [1, 1, 2]


def test_libsvm(spark, scratch):
    path = os.path.join(scratch, "points.txt")
    with open(path, "w") as fh:
        fh.write("1 1:0.5 3:2.0\n0 2:1.5\n")
    df = files.read_libsvm(spark, path, 3)
    rows = sorted((r.label, tuple(r.features.toArray())) for r in df.collect())
    assert rows == [(0.0, (0.0, 1.5, 0.0)), (1.0, (0.5, 0.0, 2.0))]


def test_delimited_catalog_table(spark, scratch):
    src = os.path.join(scratch, "tsv")
    os.makedirs(src)
    with open(os.path.join(src, "part.tsv"), "w") as fh:
        fh.write("a\t1\nb\t2\n")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())])
    name = "delimited_" + os.path.basename(scratch).replace("-", "_")
    t = files.load_delimited_table(spark, src, name, schema)
    assert sorted((r.k, r.n) for r in t.collect()) == [("a", 1), ("b", 2)]
    assert files.read_catalog_table(spark, name, ["n"]).count() == 2
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.mark.parametrize("pattern,expected", [("^r1", 2), ("2$", 2)])
def test_scan_key_regex(spark, pattern, expected):
    t = spark.createDataFrame([("r1",), ("r1",), ("r2",), ("x2",)], "row_key STRING")
    assert keyed.scan_key_regex(t, pattern).count() == expected


def test_quarantine_records(spark):
    from usagekit.operators.records import quarantine_records
    from usagekit.schemas import json_schema
    # Made-up records: valid, missing a required field, not JSON, null.
    rows = [(0, 1, '{"a": "x", "b": "y"}'), (0, 2, '{"a": "x"}'), (0, 3, '[1,2]'), (0, 4, None)]
    df = spark.createDataFrame(rows, "topic_partition INT, msg_offset BIGINT, value STRING")
    out = {r.msg_offset: r.reason for r in quarantine_records(df, json_schema(["a", "b"]), ["a", "b"]).collect()}
    assert out == {1: None, 2: "missing:b", 3: "not_json", 4: "null_value"}


def test_weighted_dimension_counts(spark, data_root):
    from usagekit.plans import reports
    tables = os.path.join(data_root, "sf0.001")
    base = reports.reports_by_dimension(spark, tables).agg(F.sum("reports")).first()[0]
    dims = {"pkgId": "pkg_id", "appVersion": "app_version", "appChannel": "app_channel"}
    doubled = reports.reports_by_dimension(spark, tables, dims=dims, weight=2)
    assert doubled.columns == ["day", "hour", "pkg_id", "app_version", "app_channel", "reports"]
    assert doubled.agg(F.sum("reports")).first()[0] == 2 * base
