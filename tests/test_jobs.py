"""Jobs that write: outputs land where asked and read back as the queries say."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from usagekit.operators.keyed import latest_cells
from usagekit.plans import jobs, store, usage


def test_daily_metrics_run(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    paths = jobs.run_daily_metrics(spark, tables, scratch)
    metrics = spark.read.parquet(paths["daily_metrics"])
    expected = usage.report_daily_metrics(spark, tables)
    assert metrics.select(*usage.METRIC_COLUMNS).exceptAll(expected).count() == 0
    assert metrics.where(F.col("row_key").isNull()).count() == 0
    reg = spark.read.parquet(paths["user_registry"])
    assert reg.exceptAll(usage.user_registry_update(spark, tables)).count() == 0
    assert spark.read.parquet(paths["package_dict"]).count() == usage.package_dictionary_update(spark, tables).count()
    assert spark.read.parquet(paths["quarantine"]).where("reason IS NULL").count() == 0


def test_store_write_backs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "store")
    jobs.write_counters_back(spark, tables, target, write_ms=2_000_000_000_000)
    written = latest_cells(spark.read.parquet(target))
    counters = store.add_metric_counters(spark, tables)
    got = written.select("row_key", "qualifier", F.col("value").cast("bigint").alias("counter"))
    assert got.exceptAll(counters).count() == 0 and counters.exceptAll(got).count() == 0
    jobs.write_key_stats(spark, tables, target, write_ms=2_000_000_000_001)
    assert spark.read.parquet(target).where("family = 's'").count() == 3 * store.metric_key_stats(spark, tables).count()


def test_store_rewrite(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "rewritten")
    jobs.rewrite_store(spark, tables, out, row_pattern="#null$", cells=[("m", "updated_by")])
    rewritten = spark.read.parquet(out)
    assert rewritten.where(F.col("row_key").rlike("#null$")).count() == 0
    assert rewritten.where("family = 'm' AND qualifier = 'updated_by'").count() == 0


def test_ensemble_report(spark, sf001):
    rows = {r["class"]: r for r in jobs.direction_ensemble_report(spark, sf001).collect()}
    assert set(rows) == {1, -1}
    assert all(r.predicted >= r.correct for r in rows.values())


def test_keyed_writes_and_messages(spark, data_root, scratch):
    import json
    tables = os.path.join(data_root, "sf0.001")
    reg = jobs.write_registry_update(spark, tables, os.path.join(scratch, "registry"))
    assert spark.read.parquet(reg).count() == usage.user_registry_update(spark, tables).count()
    pk = jobs.write_dictionary_update(spark, tables, os.path.join(scratch, "dict"))
    assert spark.read.parquet(pk).select("pkg_id").distinct().count() == spark.read.parquet(pk).count()
    folder = os.path.join(scratch, "messages")
    jobs.write_metric_messages(spark, tables, folder=folder)
    msgs = spark.read.json(folder).collect()
    assert len(msgs) == usage.report_daily_metrics(spark, tables).count()
    first = json.loads(msgs[0].value)
    assert set(first) == {"app_key", "metric", "day", "pkg_id", "app_version", "app_channel", "bucket", "value"}


def test_blacklist_from_text(spark, scratch):
    from usagekit.plans.logs import blacklist_from_text
    path = os.path.join(scratch, "logs.txt")
    # Made-up log lines: one blacklist request, one other message, one cut line.
    lines = [
        '{"log": "2026-03-01 10:00:00.000 INFO x: 黑名单请求:{\\"channelType\\":\\"1\\",\\"cphone\\":\\"100\\",'
        '\\"ipAddr\\":\\"10.0.0.1\\",\\"yzmType\\":\\"img\\"}\\n", "stream": "stdout", "time": "t"}',
        '{"log": "2026-03-01 10:00:01.000 INFO y: ok\\n", "stream": "stdout", "time": "t"}',
        '{"log": "2026-03-01 10:00:02.000 INFO x: 黑名单请求:{\\"cphone',
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = blacklist_from_text(spark, path).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ip_addr, r.cphone, r.channel_type, r.yzm_type, r.enter_date) == ("10.0.0.1", "100", "1", "img", "2026-03-01")
