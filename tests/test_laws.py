"""Laws the jobs must obey on the landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from usagekit.operators.keyed import cells_to_rows, latest_cells
from usagekit.plans import devices, reports, store, usage


def test_metric_sums(spark, sf001):
    m = usage.report_daily_metrics(spark, sf001).cache()
    dims = ["app_key", "day", "pkg_id", "app_version", "app_channel"]
    uniq = m.where("metric = 'active_user_uniq'").groupBy(*dims).agg(F.sum("value").alias("u"))
    daily = m.where("metric = 'active_user' AND bucket = 'all'").groupBy(*dims).agg(F.sum("value").alias("d"))
    assert uniq.join(daily, dims, "full").where("u IS NULL OR d IS NULL OR u <> d").count() == 0
    for metric in ("new_user", "start_times"):
        hours = m.where(f"metric = '{metric}' AND bucket <> 'all'").groupBy(*dims).agg(F.sum("value").alias("h"))
        alls = m.where(f"metric = '{metric}' AND bucket = 'all'").groupBy(*dims).agg(F.sum("value").alias("a"))
        assert hours.join(alls, dims, "full").where("h IS NULL OR a IS NULL OR h <> a").count() == 0
    assert m.where("value <= 0").count() == 0
    m.unpersist()


def test_registry_and_dictionary_keys_unique(spark, sf001):
    reg = usage.user_registry_update(spark, sf001)
    assert reg.count() == reg.select("row_key").distinct().count()
    pk = usage.package_dictionary_update(spark, sf001)
    assert pk.count() == pk.select("pkg_id").distinct().count()


def test_quarantine_partitions_records(spark, odd):
    q = reports.report_quarantine(spark, odd)
    distinct = spark.read.parquet(f"{odd}/report_messages.parquet").select("topic_partition", "msg_offset").distinct()
    assert q.count() == distinct.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        None, "null_value", "not_json", "no_time", "bad_time", "no_user"}


def test_same_day_law(spark, odd):
    kept = reports.same_day_reports(spark, odd)
    assert kept.where(F.to_date("report_time") != F.to_date("arrival_ts")).count() == 0


def test_cells_round_trip_and_latest_idempotent(spark, sf001):
    cells = store.metric_rows_to_cells(spark, sf001)
    quals = {f"{h:02d}": f"h{h:02d}" for h in range(24)}
    quals["all"] = "all_count"
    back = cells_to_rows(cells, "d", quals)
    names = list(quals.values())
    long = back.unpivot(["row_key"], names, "name", "value").where("value IS NOT NULL")
    original = cells.select("row_key", F.when(F.col("qualifier") == "all", "all_count")
                            .otherwise(F.concat(F.lit("h"), "qualifier")).alias("name"),
                            F.col("value").cast("bigint").alias("value"))
    assert long.exceptAll(original).count() == 0 and original.exceptAll(long).count() == 0
    latest = store.metric_cells_latest(spark, sf001)
    assert latest.exceptAll(latest_cells(latest)).count() == 0


def test_hour_matrix_sums(spark, sf001):
    mat = devices.hourly_event_matrix(spark, sf001)
    total = mat.select(sum(F.col(f"d{h:02d}") for h in range(24)).alias("t")).agg(F.sum("t")).first()[0]
    ev = spark.read.parquet(f"{sf001}/device_events.parquet").where("enter_time IS NOT NULL").count()
    assert total == ev


def test_first_rows(spark, sf001):
    out = devices.first_rows_by_time(spark, sf001, n=50).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 51))
    assert [(r.enter_time, r.device_id) for r in out] == sorted((r.enter_time, r.device_id) for r in out)


def test_wide_metrics_match_daily_totals(spark, odd):
    keys = ["app_key", "day", "pkg_id", "app_version", "app_channel"]
    m = usage.report_daily_metrics(spark, odd).where("bucket = 'all'")
    ref = m.groupBy(*keys).agg(*[F.sum(F.when(F.col("metric") == k, F.col("value")).otherwise(0)).cast("bigint").alias(n)
                                 for k, n in (("active_user", "active_users"), ("new_user", "new_users"),
                                              ("start_times", "starts"))])
    wide = usage.daily_metric_wide(spark, odd)
    assert wide.exceptAll(ref).count() == 0 and ref.exceptAll(wide).count() == 0
