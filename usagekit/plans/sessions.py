"""App sessions joined from page visits, and one profile row per app user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagekit.operators.records import POSITION, report_records
from usagekit.operators.relational import chain_left_join
from usagekit.plans.usage import (KEPT_REPORTS_SQL, ORDER, USER, USER_REGISTRY_UPDATE_SQL, day_firsts, hour_firsts, kept_reports,
                                  registry_additions, start_hourly, user_firsts)
from usagekit.sources.tables import read_table

GAP_MINUTES = 30
HOUR_MS = 3_600_000


def _joined(spans: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Join the time spans of each key that overlap or lie at most ``gap_ms`` apart.

    A span has start_ms, end_ms, visits, ``entry`` (its start and that page)
    and ``leave`` (minus its end and that page); joined spans have them too.
    """
    order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms", "entry", "leave")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start_ms") - F.max("end_ms").over(before) > gap_ms, F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn(
        "session", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("visits").alias("visits"),
        F.min("entry").alias("entry"), F.min("leave").alias("leave")).drop("session")


def sessions(reports: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of the page visits in ``reports`` (appKey, pkgId, clientIdMd5, histories).

    Visits are first joined within each hour and then across hours, so a user
    who makes a large share of all visits is spread over many tasks. Visits
    without a page or with impossible times are ignored, repeated ones count
    once.
    """
    users = reports.where("appKey IS NOT NULL AND pkgId IS NOT NULL AND clientIdMd5 IS NOT NULL")
    visits = users.select(F.col("appKey").alias("app_key"), F.col("pkgId").alias("pkg_id"), F.col("clientIdMd5").alias("client_id_md5"),
                          F.explode("histories").alias("visit"))
    visits = visits.select(*USER, "visit.page", F.col("visit.enterTime").alias("start_ms"), F.col("visit.exitTime").alias("end_ms"))
    visits = visits.where("page IS NOT NULL AND start_ms >= 0 AND start_ms <= end_ms").distinct()
    spans = visits.select(*USER, F.expr(f"start_ms div {HOUR_MS}").alias("hour"), "start_ms", "end_ms", F.lit(1).cast("bigint").alias("visits"),
                          F.struct("start_ms", "page").alias("entry"), F.struct((-F.col("end_ms")).alias("end"), "page").alias("leave"))
    gap = gap_minutes * 60_000
    whole = _joined(_joined(spans, [*USER, "hour"], gap), USER, gap)
    return whole.select(*USER, "start_ms", "end_ms", "visits", F.col("entry.page").alias("entry_page"), F.col("leave.page").alias("exit_page"))


def app_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every app session with its length, number of visits, entry page and exit page."""
    raw = read_table(spark, tables_dir, "report_messages")
    return sessions(report_records(raw, ["appKey", "pkgId", "clientIdMd5"], ["histories"], keep=POSITION, distinct=False))


def user_activity_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per known app user: registration, activity, version, launches, events and sessions.

    All parts are aggregated by user, so they join without another shuffle.
    """
    raw, registry = read_table(spark, tables_dir, "report_messages"), read_table(spark, tables_dir, "user_registry")
    kept = kept_reports(raw, {"clientId": "client_id"}, ["starts", "events"])
    days = day_firsts(hour_firsts(kept, ("client_id",)), ("client_id",))
    added = registry_additions(user_firsts(days, ("client_id",)), registry)
    users = registry.select(*added.columns).unionByName(added).groupBy(*USER).agg(F.min("reg_date").alias("reg_date"))

    active = days.groupBy(*USER).agg(F.count("*").alias("active_days"), F.max("day").alias("last_day"))
    version = kept.groupBy(*USER).agg(F.max(F.struct(*ORDER, "app_version"))["app_version"].alias("app_version"))
    launches = start_hourly(kept, ["client_id_md5"]).groupBy(*USER).agg(F.sum("starts").alias("starts"))
    events = kept.select(*USER, F.explode("events").alias("event")).select(*USER, "event.eventId", "event.time")
    events = events.where("eventId IS NOT NULL AND time IS NOT NULL").distinct().groupBy(*USER).agg(F.count("*").alias("events"))
    visits = app_sessions(spark, tables_dir).groupBy(*USER).agg(
        F.count("*").alias("sessions"), F.sum(F.col("end_ms") - F.col("start_ms")).alias("session_ms"))

    wide = chain_left_join(users, [active, version, launches, events, visits], USER)
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return wide.select(*USER, "reg_date", number("active_days"), "last_day", "app_version", *map(number, ("starts", "events", "sessions", "session_ms")))


# Reference SQL (DuckDB): sessions found in one pass over each user's visits.
APP_SESSIONS_SQL = """
WITH v AS (
  SELECT value, unnest(range(CAST(coalesce(json_array_length(value, '$.histories'), 0) AS BIGINT))) AS pos FROM report_messages
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), visit AS (
  SELECT DISTINCT json_extract_string(value, '$.appKey') AS app_key, json_extract_string(value, '$.pkgId') AS pkg_id,
    json_extract_string(value, '$.clientIdMd5') AS client_id_md5, json_extract_string(value, '$.histories[' || pos || '].page') AS page,
    TRY_CAST(json_extract(value, '$.histories[' || pos || '].enterTime') AS BIGINT) AS a,
    TRY_CAST(json_extract(value, '$.histories[' || pos || '].exitTime') AS BIGINT) AS b
  FROM v
), good AS (
  SELECT *, max(b) OVER (PARTITION BY app_key, pkg_id, client_id_md5 ORDER BY a, b, page
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM visit WHERE app_key IS NOT NULL AND pkg_id IS NOT NULL AND client_id_md5 IS NOT NULL AND page IS NOT NULL AND a >= 0 AND a <= b
), numbered AS (
  SELECT *, sum(CASE WHEN reached IS NULL OR a - reached > 1800000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY app_key, pkg_id, client_id_md5 ORDER BY a, b, page ROWS UNBOUNDED PRECEDING) AS session
  FROM good
)
SELECT app_key, pkg_id, client_id_md5, min(a) AS start_ms, max(b) AS end_ms, count(*) AS visits,
       first(page ORDER BY a, page) AS entry_page, first(page ORDER BY b DESC, page) AS exit_page
FROM numbered GROUP BY app_key, pkg_id, client_id_md5, session
"""

# Reference SQL (DuckDB): each part of the profile on its own, joined to the users.
USER_ACTIVITY_PROFILES_SQL = KEPT_REPORTS_SQL + """
, people AS (SELECT app_key, pkg_id, client_id_md5, min(reg_date) AS reg_date FROM (""" + USER_REGISTRY_UPDATE_SQL + """) GROUP BY ALL)
, act AS (
  SELECT app_key, pkg_id, client_id_md5, count(DISTINCT day) AS active_days, max(day) AS last_day,
         last(app_version ORDER BY report_time, msg_offset, topic_partition) AS app_version
  FROM kept GROUP BY ALL
), launch AS (
  SELECT app_key, pkg_id, client_id_md5, day, try_strptime(unnest(json_extract_string(value, '$.starts[*].time')), '%Y-%m-%d %H:%M:%S') AS st FROM kept
), launches AS (
  SELECT app_key, pkg_id, client_id_md5, count(*) AS starts FROM launch WHERE CAST(st AS DATE) = day GROUP BY ALL
), e AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(value, '$.events'), 0) AS BIGINT))) AS pos FROM kept
), event AS (
  SELECT DISTINCT app_key, pkg_id, client_id_md5, json_extract_string(value, '$.events[' || pos || '].eventId') AS id,
         TRY_CAST(json_extract(value, '$.events[' || pos || '].time') AS BIGINT) AS ms FROM e
), events AS (
  SELECT app_key, pkg_id, client_id_md5, count(*) AS events FROM event WHERE id IS NOT NULL AND ms IS NOT NULL GROUP BY ALL
), visits AS (
  SELECT app_key, pkg_id, client_id_md5, count(*) AS sessions, sum(end_ms - start_ms) AS session_ms FROM (""" + APP_SESSIONS_SQL + """) GROUP BY ALL
)
SELECT p.*, CAST(coalesce(active_days, 0) AS BIGINT) AS active_days, last_day, app_version, CAST(coalesce(starts, 0) AS BIGINT) AS starts,
       CAST(coalesce(events, 0) AS BIGINT) AS events, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(session_ms, 0) AS BIGINT) AS session_ms
FROM people p LEFT JOIN act USING (app_key, pkg_id, client_id_md5) LEFT JOIN launches USING (app_key, pkg_id, client_id_md5)
LEFT JOIN events USING (app_key, pkg_id, client_id_md5) LEFT JOIN visits USING (app_key, pkg_id, client_id_md5)
"""
