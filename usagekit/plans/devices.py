"""Device event and profile jobs: hour counts and matrices, first rows, new
devices, profiles of a day, channel members and the event/profile cogroup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.functions.columns import hour_text
from usagekit.operators.relational import cogroup, collect_and_count, ranked
from usagekit.plans.reports import hour_matrix
from usagekit.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_events")


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_profiles")


def device_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per device, day and hour code (d00-d23)."""
    ev = _events(spark, tables_dir).where("enter_time IS NOT NULL")
    return ev.groupBy("device_id", F.to_date("enter_time").alias("day"),
                      F.concat(F.lit("d"), hour_text("enter_time")).alias("hour_code")) \
        .agg(F.count(F.lit(1)).alias("events"))


def write_device_hour_counts(counts: DataFrame, path: str) -> None:
    """Write the counts as a table partitioned by day, keyed by device and hour code."""
    counts.write.mode("overwrite").partitionBy("day").parquet(path)


def hourly_event_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day with event counts in d00-d23."""
    ev = _events(spark, tables_dir).where("enter_time IS NOT NULL")
    counts = ev.groupBy(F.to_date("enter_time").alias("day"),
                        F.concat(F.lit("d"), hour_text("enter_time")).alias("hour_code")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return hour_matrix(counts)


def first_rows_by_time(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first n events by (enter_time, device_id): a top-n, each task keeps n rows."""
    ev = _events(spark, tables_dir).where("enter_time IS NOT NULL")
    top = ev.select("enter_time", "device_id", "app_key").orderBy("enter_time", "device_id").limit(n)
    return ranked(top, ["enter_time", "device_id"]).select("position", "enter_time", "device_id", "app_key")


def profiles_between(profiles: DataFrame, start: dt.date, days: int = 1) -> DataFrame:
    """Rows with ctime in [start, start + days): a half-open range on the bare column, pushed to the scan."""
    lo = dt.datetime.combine(start, dt.time())
    hi = lo + dt.timedelta(days=days)
    return profiles.where((F.col("ctime") >= _ntz(lo)) & (F.col("ctime") < _ntz(hi)))


def _ntz(value: dt.datetime):
    """A zone-less timestamp literal (independent of the session time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def profiles_of_day(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 3, 28),
                    offset_days: int = 6) -> DataFrame:
    """Device profiles of the day offset_days before as_of."""
    day = as_of - dt.timedelta(days=offset_days)
    return profiles_between(_profiles(spark, tables_dir), day).select("id", "device_id", "app_key", "ctime")


def new_device_report(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2026, 3, 28),
                      run_ts: dt.datetime = dt.datetime(2026, 3, 28, 2, 0, 0)) -> DataFrame:
    """Each device's earliest profile, minus devices seen on the baseline day, stamped with run_ts."""
    profiles = _profiles(spark, tables_dir)
    baseline = run_date - dt.timedelta(days=6)
    seen = profiles_between(profiles, baseline).select("device_id").distinct()
    cols = ["device_id", "id", "device_type", "app_key", "app_version", "app_channel", "city", "user_id", "ctime"]
    earliest = (profiles.select(*cols).groupBy("device_id")
                .agg(F.min(F.struct("ctime", "id", *[c for c in cols if c not in ("device_id", "ctime", "id")]))
                     .alias("f"))
                .select("device_id", "f.*"))
    kept = earliest.join(seen, "device_id", "left_anti")
    return kept.select(*cols, _ntz(run_ts).alias("run_ts"))


def channel_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per app and channel, with their number."""
    ev = _events(spark, tables_dir)
    return collect_and_count(ev, ["app_key", "app_channel"], "device_id", "devices", distinct=True)


def device_event_profile_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, its event times (nulls skipped, repeats kept) and distinct profile ids."""
    ev = _events(spark, tables_dir).select("device_id", "enter_time")
    pr = _profiles(spark, tables_dir).select("device_id", "id")
    return cogroup(ev, pr, ["device_id"], "enter_time", "id", ("event_times", "profile_ids"),
                   distinct_right=True)


# Reference SQL (DuckDB) for events per device, day and hour code.
DEVICE_HOUR_COUNTS_SQL = """
SELECT device_id, CAST(enter_time AS DATE) AS day, 'd' || strftime(enter_time, '%H') AS hour_code,
       CAST(count(*) AS BIGINT) AS events
FROM device_events WHERE enter_time IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): earliest profile per device, minus devices seen on the baseline day.
NEW_DEVICE_REPORT_SQL = """
WITH first AS (
  SELECT * FROM device_profiles
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ctime, id) = 1
), seen AS (
  SELECT DISTINCT device_id FROM device_profiles
  WHERE ctime >= TIMESTAMP '2026-03-22 00:00:00' AND ctime < TIMESTAMP '2026-03-23 00:00:00'
)
SELECT device_id, id, device_type, app_key, app_version, app_channel, city, user_id, ctime,
       TIMESTAMP '2026-03-28 02:00:00' AS run_ts
FROM first WHERE device_id NOT IN (SELECT device_id FROM seen)
"""

# Reference SQL (DuckDB): distinct devices per app and channel.
CHANNEL_DEVICES_SQL = """
SELECT app_key, app_channel, list_sort(list(DISTINCT device_id)) AS devices,
       CAST(count(DISTINCT device_id) AS BIGINT) AS n
FROM device_events GROUP BY app_key, app_channel
"""

# Reference SQL (DuckDB): event counts per day, d00..d23.
HOURLY_EVENT_MATRIX_SQL = """
SELECT CAST(enter_time AS DATE) AS day, """ + ", ".join(
    f"CAST(count(*) FILTER (WHERE hour(enter_time) = {h}) AS BIGINT) AS d{h:02d}" for h in range(24)) + """
FROM device_events WHERE enter_time IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB): profiles of the day six days before 2026-03-28.
PROFILES_OF_DAY_SQL = """
SELECT id, device_id, app_key, ctime FROM device_profiles
WHERE ctime >= TIMESTAMP '2026-03-22 00:00:00' AND ctime < TIMESTAMP '2026-03-23 00:00:00'
"""

# Reference SQL (DuckDB): per device, sorted event times and distinct profile ids.
DEVICE_EVENT_PROFILE_COGROUP_SQL = """
WITH ids AS (SELECT device_id FROM device_events UNION SELECT device_id FROM device_profiles),
ev AS (SELECT device_id, list_sort(list(enter_time) FILTER (WHERE enter_time IS NOT NULL)) AS t
       FROM device_events GROUP BY device_id),
pr AS (SELECT device_id, list_sort(list(DISTINCT id)) AS p FROM device_profiles GROUP BY device_id)
SELECT ids.device_id, coalesce(ev.t, []) AS event_times, coalesce(pr.p, []) AS profile_ids
FROM ids LEFT JOIN ev USING (device_id) LEFT JOIN pr USING (device_id)
"""
