"""Small inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagekit.functions.calendar import calendar_fields
from usagekit.functions.distributions import chi2_sf, kolmogorov_sf, standard_normal_cdf, t_two_sided
from usagekit.operators import keyed, ml, stats
from usagekit.operators.graph import page_rank
from usagekit.plans import usage

RAW = "msg_offset BIGINT, topic_partition INT, arrival_ts TIMESTAMP_NTZ, msg_key STRING, value STRING"


def report(offset, user, time, version, starts=(), channel="c1", app="appA", pkg="pkgP", extra=None):
    """A made-up app report record for the tests."""
    payload = {"reportTime": time, "appKey": app, "pkgId": pkg, "appVersion": version, "appChannel": channel,
               "clientId": f"client-{user}", "clientIdMd5": f"md5-{user}", "appName": "Test App",
               "deviceType": "android", "starts": [{"time": s} for s in starts]}
    payload.update(extra or {})
    arrival = dt.datetime.strptime(time[:10].replace("/", "-"), "%Y-%m-%d") + dt.timedelta(hours=23, minutes=59)
    return (offset, 0, arrival, None, json.dumps(payload))


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ------------------------------------------------------------------ attribution


@pytest.fixture(scope="module")
def attribution(spark):
    day = "2026-03-10"
    raw = spark.createDataFrame([
        report(1, "u1", f"{day} 09:05:00", "v1", [f"{day} 08:59:00", "2026-03-09 23:50:00"]),
        report(2, "u1", f"{day} 09:40:00", "v2"),
        report(3, "u1", f"{day} 10:10:00", "v2", [f"{day} 10:09:00"]),
        report(4, "u2", f"{day} 10:30:00", "v2", [f"{day} 10:29:00"]),
        report(4, "u2", f"{day} 10:30:00", "v2", [f"{day} 10:29:00"]),   # a copy of one delivery
        (5, 0, dt.datetime(2026, 3, 10, 12), None, '{"reportTime": "2026-03-10 1'),   # truncated
        (6, 0, dt.datetime(2026, 3, 10, 12), None, "[1,2]"),
        (7, 0, dt.datetime(2026, 3, 10, 12), None, None),
    ], RAW)
    registry = spark.createDataFrame([], "row_key STRING, app_key STRING, pkg_id STRING, client_id_md5 STRING, "
                                         "client_id STRING, reg_date DATE, app_version STRING, app_channel STRING")
    kept = usage.kept_reports(raw, arrays=["starts"])
    return usage.daily_metrics(kept, registry)


def test_attribution_case(attribution):
    got = rows_of(attribution, "metric", "app_version", "bucket", "value")
    assert got == sorted([
        ("active_user", "v1", "09", 1), ("active_user", "v1", "all", 1),
        ("active_user", "v2", "10", 2), ("active_user", "v2", "all", 1),
        ("active_user_uniq", "v1", "09", 1), ("active_user_uniq", "v2", "10", 1),
        ("new_user", "v1", "09", 1), ("new_user", "v1", "all", 1),
        ("new_user", "v2", "10", 1), ("new_user", "v2", "all", 1),
        ("start_times", "v1", "08", 1), ("start_times", "v1", "all", 1),
        ("start_times", "v2", "10", 2), ("start_times", "v2", "all", 2),
    ])


def test_late_and_blank_reports(spark):
    raw = spark.createDataFrame([
        report(1, "u1", "2026-03-10 09:05:00", "", channel=None),
        report(2, "u2", "2026-03-10 09:06:00", "null", channel="null"),
        report(3, "u3", "2026/03/10 09:07", "v1"),
    ], RAW)
    late = (9, 0, dt.datetime(2026, 3, 12, 1), None, json.dumps(
        {"reportTime": "2026-03-10 09:00:00", "appKey": "appA", "pkgId": "pkgP", "clientIdMd5": "md5-u9"}))
    raw = raw.union(spark.createDataFrame([late], RAW))
    kept = usage.kept_reports(raw)
    assert rows_of(kept, "client_id_md5", "app_version", "app_channel") == [
        ("md5-u1", "null", "null"), ("md5-u2", "null", "null")]


def test_odd_payloads(spark):
    """Only one whole JSON object is a record; an odd nested value costs no more than itself."""
    day = "2026-03-10"
    good = json.loads(report(0, "u", f"{day} 09:00:00", "v1")[4])
    starts = [["x", {"time": f"{day} 08:00:00"}, 5, None], "x", {"time": 1}, None, [], [{"time": {"a": 1}}]]
    texts = [json.dumps({**good, "clientIdMd5": f"m{i}", "starts": s}) for i, s in enumerate(starts)]
    text = json.dumps(good)
    bad = [text + " tail", text + text, text + "," + text, text + "]", text + "] []", text[:-1], "", " ", "7", "null",
           "[" + text + "]", text.replace('"', "'"), text[:-1] + ', "n": NaN}', None]
    raw = spark.createDataFrame([(i, 0, dt.datetime(2026, 3, 10, 12), None, t) for i, t in enumerate(texts + bad)], RAW)
    kept = usage.kept_reports(raw, arrays=["starts"])
    assert sorted(r.client_id_md5 for r in kept.collect()) == [f"m{i}" for i in range(len(starts))]
    assert [(r.bucket, r.starts) for r in usage.start_hourly(kept).collect()] == [("08", 1)]


# ------------------------------------------------------------------ relational


@pytest.fixture(scope="module")
def stock(spark):
    sold = spark.createDataFrame([("tea", 7), ("tea", 9), ("tea", 4), ("rice", 5), ("salt", 6)], "item STRING, n INT")
    shelf = spark.createDataFrame([("tea", "north"), ("tea", "south"), ("rice", "north"), ("oats", "east")],
                                  "item STRING, place STRING")
    return sold, shelf


# ------------------------------------------------------------------ keyed tables


def test_upsert_and_counters(spark):
    t = spark.createDataFrame([("door", 4, "open")], "k STRING, version INT, value STRING")
    for version, value in ((9, "shut"), (6, "ajar")):
        t = keyed.upsert_latest(t, spark.createDataFrame([("door", version, value)], t.schema), ["k"], "version")
    assert t.collect()[0].value == "shut"
    c = spark.createDataFrame([], "k STRING, n BIGINT")
    seen = []
    for delta in (5, -2, 0, 8):
        c = keyed.add_counters(c, spark.createDataFrame([("door", delta)], c.schema), ["k"], "n")
        seen.append(c.collect()[0].n)
    assert seen == [5, 3, 3, 11]


def test_cells_round_trip(spark):
    metrics = spark.createDataFrame(
        [("k1", "00", 3), ("k1", "all", 3), ("k2", "13", 7), ("k2", "all", 7)], "row_key STRING, bucket STRING, value BIGINT")
    cells = keyed.rows_to_cells(metrics, "row_key", "d", "bucket", "value", 10)
    back = keyed.cells_to_rows(cells, "d", {"00": "h00", "13": "h13", "all": "all_count"})
    assert rows_of(back, "row_key", "h00", "h13", "all_count") == [("k1", 3, None, 3), ("k2", None, 7, 7)]


def test_key_range_is_byte_order(spark):
    t = spark.createDataFrame([("a",), ("k",), ("q~",), ("r",), ("é",)], "row_key STRING")
    assert [r.row_key for r in keyed.scan_key_range(t, "k", "r").collect()] == ["k", "q~"]
    assert len(keyed.scan_key_range(t, "k", "").collect()) == 4


# ------------------------------------------------------------------ functions


def test_iso_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1),), (dt.datetime(2017, 1, 2),), (dt.datetime(2017, 1, 9),)],
                               "t TIMESTAMP_NTZ")
    cal = calendar_fields("t")
    got = [(r.iso_week, r.iso_year) for r in df.select(cal["iso_week"].alias("iso_week"),
                                                       cal["iso_year"].alias("iso_year")).collect()]
    assert got == [("52", 2016), ("01", 2017), ("02", 2017)]


def test_distribution_tails():
    """Values from printed tables of critical points."""
    for df, critical in ((1, 3.841459), (3, 7.814728), (4, 9.487729), (100, 124.342113)):
        assert chi2_sf(critical, df) == pytest.approx(0.05, abs=1e-7)
    for df, critical in ((1, 12.706205), (5, 2.570582), (30, 2.042272)):
        assert t_two_sided(critical, df) == pytest.approx(0.05, abs=1e-6)
    assert kolmogorov_sf(1.358099) == pytest.approx(0.05, abs=1e-6)
    z = np.linspace(-8, 8, 1001)
    assert np.allclose(standard_normal_cdf(z), [math.erfc(-x / math.sqrt(2)) / 2 for x in z], rtol=0, atol=1e-13)


# ------------------------------------------------------------------ statistics


def test_summary_and_correlations(spark):
    data = np.array([[4.5, 0.0, -3.0], [1.5, 8.0, 0.0], [0.0, 6.5, 11.0], [7.0, 0.0, 2.5]])
    df = spark.createDataFrame(data.tolist(), "a DOUBLE, b DOUBLE, c DOUBLE")
    s = {r.feature: r for r in stats.column_summary(df, {k: F.col(k) for k in "abc"}).collect()}
    for i, k in enumerate("abc"):
        assert s[k].mean == pytest.approx(data[:, i].mean()) and s[k].variance == pytest.approx(data[:, i].var(ddof=1))
    assert [s[k].nonzeros for k in "abc"] == [3, 2, 3]
    expected = np.corrcoef(data.T)
    assert stats.correlation(df, F.col("a"), F.col("c")).collect()[0].pearson == pytest.approx(expected[0, 2])
    matrix = stats.correlation_matrix(df, {i: F.col(k) for i, k in enumerate("abc")}).collect()
    assert len(matrix) == 9 and all(r.pearson == pytest.approx(expected[r.i, r.j]) for r in matrix)


def test_chi_square_tests(spark):
    fit = spark.createDataFrame([("x", 18), ("y", 30), ("z", 12)], "c STRING, w INT")
    r = stats.chi_square_fit(fit, "c", "w").collect()[0]
    # Twenty are expected of each: (4 + 100 + 64) / 20, and exp(-x/2) is the tail for two degrees.
    assert (r.statistic, r.df) == (pytest.approx(8.4), 2) and r.p_value == pytest.approx(math.exp(-4.2))
    table = np.array([[9, 1, 5], [3, 8, 4]])
    cells = [(i, j) for i in range(2) for j in range(3) for _ in range(table[i, j])]
    ind = stats.chi_square_independence(spark.createDataFrame(cells, "r INT, c INT"), "r", "c").collect()[0]
    even = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    statistic = ((table - even) ** 2 / even).sum()
    assert (ind.statistic, ind.df) == (pytest.approx(statistic), 2)
    assert ind.p_value == pytest.approx(math.exp(-statistic / 2))


def test_ks_and_density(spark):
    values = [-1.7, -0.4, -0.4, 0.9, 1.1, 2.6]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    below = [math.erfc(-v / math.sqrt(2)) / 2 for v in values]
    gap = max(max(f - sum(w < v for w in values) / 6, sum(w <= v for w in values) / 6 - f)
              for v, f in zip(values, below))
    assert stats.ks_normal(df, F.col("x")).collect()[0].statistic == pytest.approx(gap)
    got = {r.point: r.density for r in stats.kernel_density(df, F.col("x"), [-2.0, 0.5], 0.8).collect()}
    for point, density in got.items():
        bells = [math.exp(-((point - v) / 0.8) ** 2 / 2) / (0.8 * math.sqrt(2 * math.pi)) for v in values]
        assert density == pytest.approx(sum(bells) / 6)


def test_welch(spark):
    df = spark.createDataFrame([(5, 4, 2.0, 1.0, 1.0, 1.5)],
                               "n_treat LONG, n_ctrl LONG, mean_treat DOUBLE, mean_ctrl DOUBLE, var_treat DOUBLE, var_ctrl DOUBLE")
    r = stats.welch_t(df).collect()[0]
    a, b = 1.0 / 5, 1.5 / 4
    assert r.t == pytest.approx(1.0 / math.sqrt(a + b))
    assert r.df == pytest.approx((a + b) ** 2 / (a * a / 4 + b * b / 3))
    assert r.p_value == pytest.approx(t_two_sided(r.t, r.df))


# ------------------------------------------------------------------ models and graphs


def test_balance_and_vote(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(7)] + [(10 + i, 0.0) for i in range(3)], "point_id LONG, label DOUBLE")
    out = ml.balance_classes(df)
    assert out.where("label = 1").count() == 35 and out.where("label = 0").count() == 33
    s = spark.createDataFrame([(0.7, 0.8), (0.3, 0.2), (0.7, 0.3), (0.5, 0.9)], "a DOUBLE, b DOUBLE")
    votes = [r.v for r in s.select(ml.agreement(ml.vote(F.col("a"), 0.6), ml.vote(F.col("b"), 0.6)).alias("v")).collect()]
    assert votes == [1, -1, 0, 0]


def test_page_rank(spark):
    links = {"home": ["news", "shop"], "news": ["home"], "shop": ["home", "news", "help"], "help": ["shop"]}
    edges = spark.createDataFrame([(a, b) for a, out in links.items() for b in out] + [("help", "shop")],
                                  "src STRING, dst STRING")
    ranks = dict.fromkeys(links, 1.0)
    for _ in range(20):
        ranks = {p: 0.15 + 0.85 * sum(ranks[a] / len(out) for a, out in links.items() if p in out) for p in links}
    got = {r.page: r.rank for r in page_rank(edges, iterations=20).collect()}
    assert got == pytest.approx(ranks, abs=1e-9)


def test_messages_parse_back(spark):
    from usagekit.sources.messages import to_messages
    df = spark.createDataFrame([("k1", "a", 3)], "key STRING, metric STRING, value BIGINT")
    msg = to_messages(df, "key", ["metric", "value"]).collect()[0]
    assert msg.key == "k1" and json.loads(msg.value) == {"metric": "a", "value": 3}


def test_page_rank_with_salted_hubs(spark):
    """Salting a hub's edges over many buckets leaves every rank unchanged."""
    rows = [("A", "B"), ("A", "C"), ("B", "A"), ("B", "C"), ("C", "A"), ("C", "B"), ("C", "D"), ("D", "C")]
    rows += [("H", f"p{i}") for i in range(40)] + [(f"p{i}", "H") for i in range(0, 40, 3)] + [("A", "H")]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    plain = {r.page: r.rank for r in page_rank(edges, iterations=12).collect()}
    salted = {r.page: r.rank for r in page_rank(edges, iterations=12, edges_per_task=3).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) < 1e-9 for k in plain)


def test_wall_clock_survives_session_zone(spark):
    """A time inside a daylight-saving gap of the session zone keeps its hour and keys."""
    from usagekit.functions.calendar import time_keys
    from usagekit.functions.columns import hour_start, hour_text, parse_time, time_text
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:15",), ("2026-02-30 01:00:00",), ("2026-03-08 2:30:15",),
                                    ("2026-03-08 02:30:60",)], "t STRING")
        keys = time_keys("ts")
        out = df.select(parse_time("t").alias("ts")).select(
            "ts", hour_text("ts").alias("h"), time_text("ts").alias("txt"), hour_start("ts").alias("hs"),
            keys["minute_key"].alias("mk")).collect()
        assert out[0].ts == dt.datetime(2026, 3, 8, 2, 30, 15) and out[0].h == "02"
        assert out[0].txt == "2026-03-08 02:30:15" and out[0].hs == dt.datetime(2026, 3, 8, 2, 0)
        assert out[0].mk == "202603080230"
        assert [r.ts for r in out[1:]] == [None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
