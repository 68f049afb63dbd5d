"""Streams equal their batch results across batches, restarts and replays."""

from __future__ import annotations

import os
import statistics

from pyspark.sql import functions as F

from usagekit.streaming import feeds as sfeeds
from usagekit.streaming.sinks import run_to_end, write_batch

FEED = "line_id BIGINT, feed STRING, batch_no INT, line STRING"


def _write_chunks(spark, folder, rows, chunks):
    for i in range(chunks):
        part = [r for r in rows if r[2] == i]
        spark.createDataFrame(part, FEED).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(FEED).option("maxFilesPerTrigger", "1").parquet(folder)


def _amount_rows():
    # Made-up feed lines, including malformed ones that must be ignored.
    lines = ["fig,3", "Fig,4", " fig , 5 ", "kiwi,x", "", "kiwi,-2", "fig,1,2", "lime,10", "kiwi,7"]
    return [(i, "amounts", i % 3, line) for i, line in enumerate(lines)]


def test_add_totals_survive_restart_and_replay(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    rows = _amount_rows()
    _write_chunks(spark, src, [r for r in rows if r[2] < 2], 2)
    run_to_end(sfeeds.start_add_totals(_stream(spark, src), work))
    _write_chunks(spark, src, [r for r in rows if r[2] == 2], 3)
    run_to_end(sfeeds.start_add_totals(_stream(spark, src), work))   # resumes from the checkpoint
    expected = {"fig": 8, "Fig": 4, "kiwi": 5, "lime": 10}
    got = {r.name: r.total for r in sfeeds.read_added_totals(spark, work).collect()}
    assert got == expected
    # Without the last commit mark the query runs its last batch once more.
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run_to_end(sfeeds.start_add_totals(_stream(spark, src), work))
    assert {r.name: r.total for r in sfeeds.read_added_totals(spark, work).collect()} == expected


def test_running_totals_overwrite(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _write_chunks(spark, src, _amount_rows(), 3)
    run_to_end(sfeeds.start_running_totals(_stream(spark, src), work))
    got = {r.name: r.total for r in sfeeds.read_running_totals(spark, work).collect()}
    assert got == {"fig": 8, "Fig": 4, "kiwi": 5, "lime": 10}


def test_word_counters(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    rows = [(0, "words", 0, "Bill  bill "), (1, "words", 1, " bill\tx Bill"), (2, "words", 2, "")]
    _write_chunks(spark, src, rows, 3)
    run_to_end(sfeeds.start_word_counters(_stream(spark, src), work))
    got = {r.word: r.n for r in sfeeds.read_word_counters(spark, work).collect()}
    assert got == {"Bill": 2, "bill": 1, "bill\tx": 1}


def test_ab_test_stops_at_significance(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    rows, i = [], 0
    for b in range(6):
        for k in range(6):
            shift = 0.0 if b < 2 else 5.0
            rows.append((i, "trials", b, f"true,{10 + shift + (k % 3) * 0.1}"))
            rows.append((i + 1, "trials", b, f"false,{10 + (k % 3) * 0.1}"))
            i += 2
    rows.append((i, "trials", 0, "maybe,3.0"))
    _write_chunks(spark, src, rows, 6)
    run_to_end(sfeeds.start_ab_test(_stream(spark, src), work))
    out = sfeeds.read_ab_test(spark, work).orderBy("batch_no").collect()
    assert out[-1].stop and all(not r.stop for r in out[:-1])
    assert out[-1].p_value < 0.05 and all(r.p_value >= 0.05 for r in out[:-1] if r.p_value is not None)
    assert out[0].n_treat == 6 and out[0].n_ctrl == 6


def test_sink_schema_when_empty(spark, scratch):
    from usagekit.streaming.sinks import read_batches
    from pyspark.sql import types as T
    df = read_batches(spark, os.path.join(scratch, "nothing"), T.StructType([T.StructField("a", T.LongType())]))
    assert df.count() == 0 and df.columns == ["a", "batch_id"]


# ------------------------------------------------------------------ report streams

REPORT = "msg_offset BIGINT, topic_partition INT, arrival_ts TIMESTAMP_NTZ, msg_key STRING, value STRING"


def _report_rows():
    """Made-up report records over three days, with a copy, a late record and a non-object."""
    import datetime as dt
    import json
    rows, off = [], 0
    for day in (10, 11, 12):
        for hour, user, version, starts in ((9, "u1", "v1", [f"2026-03-{day} 08:59:00"]), (9, "u1", "v2", []),
                                            (10, "u2", "v2", [f"2026-03-{day} 10:01:00", "2026-01-01 00:00:00"]),
                                            (11, "u3", "", [])):
            off += 1
            t = f"2026-03-{day} {hour:02d}:{off % 60:02d}:00"
            payload = {"reportTime": t, "appKey": "appA", "pkgId": f"pkg{off % 2}", "appVersion": version,
                       "appChannel": "c1", "clientId": f"client-{user}", "clientIdMd5": f"md5-{user}",
                       "appName": "Test App", "deviceType": "ios", "starts": [{"time": s} for s in starts]}
            rows.append((off, off % 3, dt.datetime(2026, 3, day, hour, 59), None, json.dumps(payload)))
    rows.append(rows[0])
    rows.append((999, 0, dt.datetime(2026, 3, 12, 12), None, "[1,2]"))
    return rows


def test_active_user_state_is_evicted(spark, scratch):
    from usagekit.streaming import reports as sreports
    rows = _report_rows()
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    for day in sorted({r[2].date() for r in rows}):
        spark.createDataFrame([r for r in rows if r[2].date() == day], REPORT).coalesce(1) \
            .write.mode("append").parquet(src)
    stream = spark.readStream.schema(REPORT).option("maxFilesPerTrigger", "1").parquet(src)
    query = sreports.start_active_users(stream, work, delay="1 hour")
    run_to_end(query)
    progress = [p for p in query.recentProgress if p["stateOperators"]]
    assert any(p["stateOperators"][0]["numRowsRemoved"] > 0 for p in progress)
    from usagekit.plans import usage
    metrics = sreports.read_active_users(spark, work)
    registry = spark.createDataFrame([], "app_key STRING, pkg_id STRING, client_id_md5 STRING")
    raw = spark.createDataFrame(rows, REPORT)
    batch = usage.daily_metrics(usage.kept_reports(raw, arrays=["starts"]), registry) \
        .where(F.col("metric").isin("active_user", "active_user_uniq"))
    assert metrics.exceptAll(batch).count() == 0 and batch.exceptAll(metrics).count() == 0


def test_ab_test_rows_for_batches_without_trials(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    rows = [(0, "trials", 0, "true,1.0"), (1, "trials", 0, "false,2.0"), (2, "words", 1, "no trials here"),
            (3, "trials", 2, "true,1.5"), (4, "trials", 2, "false,2.5")]
    _write_chunks(spark, src, rows, 3)
    run_to_end(sfeeds.start_ab_test(_stream(spark, src), work))
    out = sfeeds.read_ab_test(spark, work).orderBy("batch_no").collect()
    assert [r.batch_no for r in out] == [0, 1, 2]
    assert (out[1].n_treat, out[1].n_ctrl) == (1, 1) and out[1].t is None
    assert (out[2].n_treat, out[2].n_ctrl) == (2, 2) and out[2].t is not None and out[2].stop


def test_ab_test_with_large_values(spark, scratch):
    """A common offset of the values changes neither t nor p."""
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    treated, control = [1.0, 2.0, 4.0, 3.5], [2.5, 3.0, 5.5, 4.0]
    rows = [(i, "trials", i % 2, f"{name},{1e9 + x}") for name, xs in (("true", treated), ("false", control))
            for i, x in enumerate(xs)]
    _write_chunks(spark, src, rows, 2)
    run_to_end(sfeeds.start_ab_test(_stream(spark, src), work))
    last = sfeeds.read_ab_test(spark, work).orderBy("batch_no").collect()[-1]
    error = (statistics.variance(treated) / 4 + statistics.variance(control) / 4) ** 0.5
    assert abs(last.t - (statistics.mean(treated) - statistics.mean(control)) / error) < 1e-6


def test_ab_test_from_text_files_ends_itself_across_a_restart(spark, scratch):
    """No file after the deciding one is read, however many are waiting."""
    source, work = os.path.join(scratch, "trials"), os.path.join(scratch, "work")

    def arrive(batch, treated):
        # Made-up measurements.
        folder = os.path.join(source, f"batch_no={batch}")
        os.makedirs(folder)
        with open(os.path.join(folder, "lines.txt"), "w") as file:
            file.writelines(f"{name},{middle + k % 3 / 10}\n" for k in range(6) for name, middle in (("true", treated), ("false", 10)))
        os.utime(os.path.join(folder, "lines.txt"), (1_000_000 + batch, 1_000_000 + batch))

    def run():
        query = sfeeds.start_ab_test(sfeeds.stream_feed(spark, source, "trials"), work)
        run_to_end(query)
        return query

    def read():
        return [(r.batch_no, r.n_treat, r.stop) for r in sfeeds.read_ab_test(spark, work).orderBy("batch_no").collect()]

    arrive(0, 10)
    arrive(1, 10)
    run()
    assert read() == [(0, 6, False), (1, 12, True)]   # the input ended, the test did not
    for batch, treated in ((2, 10), (3, 30), (4, 10), (5, 10)):
        arrive(batch, treated)
    run()
    assert read() == [(0, 6, False), (1, 12, False), (2, 18, False), (3, 24, True)]
    stored = sfeeds.read_batches(spark, os.path.join(work, "moments"), sfeeds.MOMENT_SCHEMA)
    assert stored.agg(F.max("batch_no")).first()[0] == 3
    assert run() is None


def test_counters_are_renewed_between_batches(spark, scratch):
    from usagekit.streaming import reports as sreports
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    rows = _report_rows()
    key = "appA#active_user#2026-02-{}#pkg1#v1#c1"
    cells = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"
    for version, part in ((1, rows[:4]), (2, rows[4:])):
        stored = [(key.format(day), "d", "all", v, str(10 * version + v)) for day in (10, 11, 12) for v in (1, 2)]
        sreports.publish_counters(spark.createDataFrame(stored, cells), work, version)
        spark.createDataFrame(part, REPORT).coalesce(1).write.mode("append").parquet(source)
        run_to_end(sreports.start_counter_lookup(spark.readStream.schema(REPORT).parquet(source), work))
    found = {r.prior_key: r.prior_users for r in sreports.read_counter_lookup(spark, work).collect() if r.prior_users is not None}
    assert found == {key.format(10): 12, key.format(11): 22, key.format(12): 22}
    current = sreports.counter_snapshots(work).read(spark, "day_counters")
    assert "Aggregate" not in current._jdf.queryExecution().toString()


def test_device_hours_equal_the_batch_count(spark, scratch, odd):
    from usagekit.plans.devices import device_hour_counts
    from usagekit.sources.tables import read_table
    from usagekit.streaming.devices import read_device_hours, start_device_hours
    events = read_table(spark, odd, "device_events")
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    for part in (0, 1):
        events.where(F.pmod(F.xxhash64(*events.columns), F.lit(2)) == part).write.mode("append").parquet(source)
        run_to_end(start_device_hours(spark.readStream.schema(events.schema).parquet(source), work))
    found, expected = read_device_hours(spark, work), device_hour_counts(spark, odd)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
