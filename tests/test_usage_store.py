"""The streamed usage store equals the batch jobs, however its records arrive."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from tests.test_streams import REPORT, _report_rows
from usagekit.plans import usage
from usagekit.streaming import usage_store
from usagekit.streaming.sinks import run_to_end
from usagekit.streaming.versions import Table, VersionedTables

REGISTRY = ("row_key STRING, app_key STRING, pkg_id STRING, client_id_md5 STRING, client_id STRING, reg_date DATE, "
            "app_version STRING, app_channel STRING")
PACKAGES = "pkg_id STRING, app_name STRING, app_platform STRING, product_key STRING"


def same(left, right):
    assert left.columns == right.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, right.collect()))


def test_late_restarted_and_replayed_batches_leave_the_batch_result(spark, scratch):
    rows = _report_rows()
    source, store = os.path.join(scratch, "source"), os.path.join(scratch, "store")
    registry = spark.createDataFrame([("appA#pkg0#md5-u3", "appA", "pkg0", "md5-u3", None, rows[0][2].date(), "v0", "c1")], REGISTRY)
    packages = spark.createDataFrame([("pkg1", "Known", "ios", "appA")], PACKAGES)

    def run():
        stream = spark.readStream.schema(REPORT).option("maxFilesPerTrigger", "1").parquet(source)
        run_to_end(usage_store.start_usage_store(stream, store, registry, packages, parts_merged=2))

    # The last day first: a lagging partition then moves counts to earlier hours, days and versions.
    late = [r for r in rows if r[1] == 1]
    rest = [r for r in rows if r[1] != 1]
    for part in (rest[len(rest) // 2:], rest[:len(rest) // 2], late + rest[:3]):
        spark.createDataFrame(part, REPORT).coalesce(1).write.mode("append").parquet(source)
        run()

    def check():
        raw = spark.createDataFrame(rows, REPORT)
        kept = usage.kept_reports(raw, usage_store.EXTRA, ["starts"])
        same(usage_store.read_metrics(spark, store), usage.daily_metrics(kept, registry).select(*usage.METRIC_COLUMNS))
        users = usage.user_firsts(usage.day_firsts(usage.hour_firsts(kept, ("client_id",)), ("client_id",)), ("client_id",))
        same(usage_store.read_registry(spark, store, registry), registry.unionByName(usage.registry_additions(users, registry)))
        same(usage_store.read_dictionary(spark, store, packages), packages.unionByName(usage.package_additions(kept, packages)))
        assert [(r.msg_offset, r.reason) for r in usage_store.read_quarantine(spark, store).collect()] == [(999, "not_json")]

    check()
    # Without the last commit mark the query runs its last batch once more.
    commits = os.path.join(store, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run()
    check()

    cells = spark.createDataFrame([("appA#new_user#2026-03-10#pkg1#v1#c1", "d", "all", 1, "5"), ("old", "d", "00", 1, "x")],
                                  "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING")
    state = {tuple(r[:3]): r.value for r in usage_store.read_store(spark, store, cells, registry, packages).collect()}
    assert state["metrics", "appA#new_user#2026-03-10#pkg1#v1#c1", "all"] == "6" and state["metrics", "old", "00"] == "0"
    assert state["users", "appA#pkg0#md5-u3", "reg_date"] == "2026-03-10" and ("users", "appA#pkg0#md5-u3", "client_id") not in state
    assert state["packages", "pkg0", "app_name"] == "Test App"


def test_only_rejected_records_are_held_with_their_text(spark, scratch, monkeypatch):
    batch, held = spark.createDataFrame(_report_rows(), REPORT), []
    persist = type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df: held.append(df) or persist(df))
    tables = usage_store.usage_tables(scratch)
    usage_store.update_store(batch, 0, tables, spark.createDataFrame([], REGISTRY), spark.createDataFrame([], PACKAGES))
    texts = [r.value for df in held if "value" in df.columns for r in df.where("value IS NOT NULL").collect()]
    assert texts and texts == [r.value for r in tables.read(spark, "quarantine").collect()]


def test_a_batch_finds_first_reports_per_day_once_before_and_once_after_it(spark, scratch, monkeypatch):
    calls, day_firsts = [], usage.day_firsts
    for module in (usage, usage_store):
        monkeypatch.setattr(module, "day_firsts", lambda *given: calls.append(given) or day_firsts(*given))
    usage_store.update_store(spark.createDataFrame(_report_rows(), REPORT), 0, usage_store.usage_tables(scratch),
                             spark.createDataFrame([], REGISTRY), spark.createDataFrame([], PACKAGES))
    assert len(calls) == 2


def _report(position, time, user, version="v1", app="appA"):
    fields = {"reportTime": time, "appKey": app, "pkgId": "pkg0", "clientIdMd5": user, "appVersion": version}
    return position, 0, datetime.fromisoformat(time[:10]), None, json.dumps(fields)


def test_a_batch_holds_no_stored_reports_of_other_days(spark, scratch, monkeypatch):
    tables, empty = usage_store.usage_tables(scratch), (spark.createDataFrame([], REGISTRY), spark.createDataFrame([], PACKAGES))
    held = []
    for batch, day in enumerate(("2026-03-10", "2026-03-11")):
        rows = spark.createDataFrame([_report(batch, f"{day} 08:00:00", "md5-a")], REPORT)
        if batch:
            persist = type(rows).persist
            monkeypatch.setattr(type(rows), "persist", lambda df: held.append(df) or persist(df))
        usage_store.update_store(rows, batch, tables, *empty)
    days = {str(r.day) for df in held if {"day", "hour"} <= {*df.columns} for r in df.where("client_id_md5 = 'md5-a'").collect()}
    assert days == {"2026-03-11"}


def test_copies_of_launches_are_sought_on_the_days_of_a_batch(spark, scratch, monkeypatch):
    tables, scans, rows = usage_store.usage_tables(scratch), [], spark.createDataFrame(_report_rows(), REPORT)
    persist, empty = type(rows).persist, (spark.createDataFrame([], REGISTRY), spark.createDataFrame([], PACKAGES))
    usage_store.update_store(rows, 0, tables, *empty)

    def recorded(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans.extend(part for part in plan.split("Join LeftAnti")[1:] if "bucket" in part)
        return persist(df)

    monkeypatch.setattr(type(rows), "persist", recorded)
    usage_store.update_store(rows, 1, tables, *empty)
    assert scans and all("(day#" in scan for scan in scans)
    assert {r.value for r in tables.read(spark, "counters").where("metric = 'start_times' AND bucket = 'all'").collect()} == {1}


def test_odd_rows_count_as_in_the_batch_job(spark, scratch):
    # Made-up records: texts that are no reports, missing and blank fields, copies, and earlier reports that arrive late.
    first = [_report(5, "2026-03-10 09:30:00", "md5-a"), _report(6, "2026-03-11 10:00:00", "md5-a", None), _report(7, "2026-03-10 09:30:00", ""),
             _report(8, "2026-03-10 09:00:00", None), (9, 0, datetime(2026, 3, 10), None, None), (10, 0, datetime(2026, 3, 10), None, "[]"),
             _report(11, "2026-03-10 09:00:00", "md5-r")]
    late = [first[0], first[1], first[4], _report(4, "2026-03-10 09:30:00", "md5-a", "v2"), _report(3, "2026-03-11 08:00:00", "md5-a", ""),
            _report(12, "2026-03-10 09:30:00", "", "v3"), _report(2, "2026-03-10 07:00:00", "md5-r")]
    registry = spark.createDataFrame([("k", "appA", "pkg0", "md5-r", None, None, "v0", "c1"), ("n", None, "pkg0", "md5-a", None, None, None, None)],
                                     REGISTRY)
    packages, tables = spark.createDataFrame([], PACKAGES), usage_store.usage_tables(os.path.join(scratch, "store"), 2)
    for batch, rows in enumerate((first, [], late, [(20, 0, datetime(2026, 3, 12), None, "{}")], late)):
        usage_store.update_store(spark.createDataFrame(rows, REPORT), batch, tables, registry, packages)
    kept = usage.kept_reports(spark.createDataFrame([*first, *late], REPORT), usage_store.EXTRA, ["starts"])
    same(usage_store.read_metrics(spark, os.path.join(scratch, "store")), usage.daily_metrics(kept, registry).select(*usage.METRIC_COLUMNS))
    users = usage.user_firsts(usage.hour_firsts(kept, usage_store.CARRY), usage_store.CARRY)
    same(usage_store.read_registry(spark, os.path.join(scratch, "store"), registry), registry.unionByName(usage.registry_additions(users, registry)))


def test_parts_are_merged_while_readers_get_the_same_rows(spark, scratch):
    def merged(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    schema = spark.createDataFrame([], "key STRING, n BIGINT").schema
    tables = VersionedTables(os.path.join(scratch, "t"), {"totals": Table(schema, merged)}, parts_merged=2)
    assert tables.read(spark, "totals").count() == 0
    for batch in range(7):
        rows = spark.createDataFrame([("a", 1), (f"b{batch}", batch)], schema)
        tables.extend(spark, batch, {"totals": rows})
        tables.extend(spark, batch, {"totals": rows})   # replayed
        got = {r.key: r.n for r in tables.read(spark, "totals").collect()}
        assert got == {"a": batch + 1} | {f"b{k}": k for k in range(batch + 1)}
    assert [part["level"] for part in tables.current(spark)["tables"]["totals"]] == [2, 1, 0]
    # Seven parts were written and four merged ones; three of these are in use.
    assert len(tables.unused(spark)) == 8
