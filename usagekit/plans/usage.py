"""Usage metrics from the app report topic.

A user is (app_key, pkg_id, client_id_md5). A report is *kept* when its payload
is a JSON object whose reportTime parses as ``yyyy-MM-dd HH:mm:ss`` and falls
on the date the record arrived, and whose user parts are all present. Version
and channel are dimensions, not part of the user: a user is counted once per
period, under the dimensions of the first report of that period, the first
being the smallest (report_time, msg_offset, topic_partition).

Attribution runs as a chain of partial aggregations: reports collapse to one
row per user and hour, those to one per user and day, those to one per user.
Each level shuffles only the previous level's output after a map-side combine,
so a device that sends a large share of all reports never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.functions.columns import blank_label, hour_text, parse_time, row_key
from usagekit.operators.records import POSITION, report_records
from usagekit.sources.tables import read_table

USER = ["app_key", "pkg_id", "client_id_md5"]
DIMS = ["app_key", "pkg_id", "app_version", "app_channel"]
METRIC_COLUMNS = ["app_key", "metric", "day", "pkg_id", "app_version", "app_channel", "bucket", "value"]
ORDER = ["report_time", "msg_offset", "topic_partition"]
ALL_BUCKET = "all"


def kept_reports(raw: DataFrame, extra: dict[str, str] | None = None,
                 arrays: list[str] | None = None, distinct: bool = True, late: bool = False) -> DataFrame:
    """Kept reports with user, labelled dims, day and hour.

    ``extra`` maps further payload fields to output names; ``arrays`` names the
    nested arrays to decode. Only these fields are decoded. With
    ``distinct=False`` copies of a delivery are left in: first-report
    attribution takes a minimum, which copies cannot change, so it skips the
    deduplicating shuffle. With ``late`` reports that arrived after their day
    are kept too.
    """
    recs = report_records(raw, kept_fields(extra), arrays, distinct=distinct)
    return kept_from_records(recs, extra, arrays, late)


def kept_fields(extra: dict[str, str] | None = None) -> list[str]:
    """Payload fields a kept report needs, plus the named extras."""
    strings = ["reportTime", "appKey", "pkgId", "appVersion", "appChannel", "clientIdMd5", *(extra or {})]
    return list(dict.fromkeys(strings))


def kept_from_records(recs: DataFrame, extra: dict[str, str] | None = None,
                      arrays: list[str] | None = None, late: bool = False) -> DataFrame:
    """Kept reports from already decoded JSON-object records (see :func:`kept_reports`)."""
    extra = extra or {}
    out = recs.select(
        *POSITION, "arrival_ts",
        parse_time("reportTime").alias("report_time"),
        F.col("appKey").alias("app_key"), F.col("pkgId").alias("pkg_id"),
        F.col("clientIdMd5").alias("client_id_md5"),
        blank_label("appVersion").alias("app_version"),
        blank_label("appChannel").alias("app_channel"),
        *[F.col(k).alias(v) for k, v in extra.items()],
        *(arrays or []),
    )
    reported, arrived = F.to_date("report_time"), F.to_date("arrival_ts")
    kept = out.where(
        F.col("report_time").isNotNull()
        & (reported <= arrived if late else reported == arrived)
        & F.col("app_key").isNotNull() & F.col("pkg_id").isNotNull()
        & F.col("client_id_md5").isNotNull()
    )
    return kept.withColumn("day", F.to_date("report_time")).withColumn(
        "hour", hour_text("report_time"))


def _first(*fields: str) -> Column:
    return F.min(F.struct(*[F.col(f) for f in fields])).alias("first")


def hour_firsts(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per user, day and hour: that hour's first report's order and dims.

    ``carry`` names further report columns taken from the same first report.
    """
    return (kept.groupBy(*USER, "day", "hour")
            .agg(_first(*ORDER, "app_version", "app_channel", *carry))
            .select(*USER, "day", "hour", "first.*"))


def day_firsts(hours: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per user and day, from the hourly firsts (min of mins)."""
    return (hours.groupBy(*USER, "day")
            .agg(_first(*ORDER, "app_version", "app_channel", "hour", *carry))
            .select(*USER, "day", "first.*"))


def user_firsts(days: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per user: the first kept report overall, with its day and hour."""
    return (days.groupBy(*USER)
            .agg(_first(*ORDER, "app_version", "app_channel", "day", "hour", *carry))
            .select(*USER, "first.*"))


def _count_by(df: DataFrame, bucket: str | None, name: str, change: str | None = None) -> DataFrame:
    """Rows per dims, day and ``bucket``, or the sum of their ``change``."""
    keys = [*DIMS, "day"] + ([bucket] if bucket else [])
    return df.groupBy(*keys).agg((F.sum(change) if change else F.count(F.lit(1))).alias(name))


def _with_all_bucket(hourly: DataFrame, value: str) -> DataFrame:
    """Hourly counts plus an 'all' bucket per dims and day (sum of the hours)."""
    day_total = hourly.groupBy(*DIMS, "day").agg(F.sum(value).alias(value)) \
        .withColumn("bucket", F.lit(ALL_BUCKET))
    return hourly.unionByName(day_total)


def hourly_active(hours: DataFrame, change: str | None = None) -> DataFrame:
    """Users per dims, day and hour from hourly firsts."""
    return _count_by(hours, "hour", "users", change)


def daily_active(days: DataFrame) -> DataFrame:
    """Users per dims and day from daily firsts."""
    return _count_by(days, None, "users")


def first_hour_active(days: DataFrame, change: str | None = None) -> DataFrame:
    """Users per dims, day and hour of their first report that day."""
    return _count_by(days, "hour", "users", change)


def new_user_counts(users: DataFrame, registry: DataFrame, change: str | None = None) -> DataFrame:
    """Users absent from the registry, counted at their first report, by hour and 'all'."""
    known = registry.select(*USER)
    fresh = users.join(known, on=USER, how="left_anti")
    hourly = _count_by(fresh, "hour", "users", change).withColumnRenamed("hour", "bucket")
    return _with_all_bucket(hourly, "users")


def start_counts(kept_with_starts: DataFrame) -> DataFrame:
    """Launches listed in ``starts`` dated on the report's day, by launch hour and 'all'."""
    return _with_all_bucket(start_hourly(kept_with_starts), "starts")


def metric_rows(df: DataFrame, metric: str, value: str, bucket: str | Column) -> DataFrame:
    """Counts as metric-table rows (metric name, bucket, value)."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return df.select("app_key", F.lit(metric).alias("metric"), "day", "pkg_id", "app_version",
                     "app_channel", b.alias("bucket"), F.col(value).cast("bigint").alias("value"))


def start_hourly(kept_with_starts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Launch counts per dims, day and launch hour (no 'all' bucket yet), and per ``keys`` if given."""
    # explode_outer adds no inferred filter on ``starts``, so this branch reads
    # the same deduplicated decode as the user branches (one shared exchange).
    starts = (kept_with_starts
              .select(*keys, *DIMS, "day", F.explode_outer("starts").alias("s"))
              .select(*keys, *DIMS, "day", parse_time(F.col("s.time")).alias("start_time"))
              .where(F.to_date("start_time") == F.col("day")))
    return (starts.groupBy(*keys, *DIMS, "day", hour_text("start_time").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("starts")))


def daily_metrics(kept: DataFrame, registry: DataFrame) -> DataFrame:
    """All metric rows: active_user (HH, all), active_user_uniq (HH), new_user and start_times (HH, all).

    ``kept`` is the distinct kept reports carrying the ``starts`` array (see
    :func:`kept_reports`). Every metric branches off that one deduplicated
    decode, so the branches share its shuffle (AQE reuses the exchange) and
    the raw topic is scanned and decoded once.
    """
    return metrics_from_parts(hour_firsts(kept), start_hourly(kept), registry, partial=False)


def metrics_from_parts(hours: DataFrame, starts_hourly: DataFrame, registry: DataFrame,
                       partial: bool = True) -> DataFrame:
    """Metric rows from hourly firsts and hourly launch counts.

    With ``partial`` the inputs may hold partial results (e.g. one set per
    micro-batch): hourly firsts are re-reduced by minimum and launch counts by
    sum, so the result does not depend on how the reports were split.
    """
    if partial:
        hours = hour_firsts(hours)
        starts_hourly = starts_hourly.groupBy(*DIMS, "day", "bucket").agg(F.sum("starts").alias("starts"))
    days = day_firsts(hours)
    return metrics_from_firsts(hours, days, user_firsts(days), starts_hourly, registry)


def metrics_from_firsts(hours: DataFrame, days: DataFrame, users: DataFrame, starts_hourly: DataFrame,
                        registry: DataFrame, change: str | None = None) -> DataFrame:
    """Metric rows from the first reports per hour, day and user, each complete, and hourly launch counts.

    ``change`` names a column of the first reports that is 1 for those to add
    and -1 for those to take away; the rows are then signed changes.
    """
    uniq = first_hour_active(days, change)
    # Each user-day has exactly one first hour, so the day's users are the sum over its first hours.
    daily = uniq.groupBy(*DIMS, "day").agg(F.sum("users").alias("users"))
    parts = [
        metric_rows(hourly_active(hours, change), "active_user", "users", "hour"),
        metric_rows(daily, "active_user", "users", F.lit(ALL_BUCKET)),
        metric_rows(uniq, "active_user_uniq", "users", "hour"),
        metric_rows(new_user_counts(users, registry, change), "new_user", "users", "bucket"),
        metric_rows(_with_all_bucket(starts_hourly, "starts"), "start_times", "starts", "bucket"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("value != 0" if change else "value > 0")


def metric_row_key(df: DataFrame) -> Column:
    """Store key appKey#metric#day#pkg#version#channel of a metric row."""
    return row_key("app_key", "metric", F.date_format("day", "yyyy-MM-dd"), "pkg_id",
                   "app_version", "app_channel")


def registry_additions(users: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows for users never seen before, from their first kept report.

    ``users`` comes from :func:`user_firsts` carrying ``client_id``.
    """
    return registry_rows(users.join(registry.select(*USER), on=USER, how="left_anti")).drop(*ORDER)


def registry_rows(users: DataFrame) -> DataFrame:
    """Users as registry rows, with the time and position of their first kept report."""
    return users.select(
        row_key(*USER).alias("row_key"), *USER, F.col("client_id"),
        F.col("day").alias("reg_date"), "app_version", "app_channel", *ORDER)


def package_firsts(kept: DataFrame) -> DataFrame:
    """Dictionary rows of all packages, with the time and position of their first kept report."""
    firsts = (kept.groupBy("pkg_id")
              .agg(F.min(F.struct(*ORDER, "app_name", "device_type", "app_key")).alias("f")))
    return firsts.select("pkg_id", blank_label("f.app_name").alias("app_name"),
                         blank_label("f.device_type").alias("app_platform"),
                         blank_label("f.app_key").alias("product_key"), *(f"f.{c}" for c in ORDER))


def package_additions(kept: DataFrame, packages: DataFrame) -> DataFrame:
    """Dictionary rows for packages absent from the dictionary, from their first kept report."""
    return package_firsts(kept).drop(*ORDER).join(packages.select("pkg_id"), on="pkg_id", how="left_anti")


# ---------------------------------------------------------------- jobs


def _kept(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    kw.setdefault("distinct", False)
    return kept_reports(read_table(spark, tables_dir, "report_messages"), **kw)


def report_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every daily usage counter per app, package, version and channel."""
    raw = read_table(spark, tables_dir, "report_messages")
    registry = read_table(spark, tables_dir, "user_registry")
    return daily_metrics(kept_reports(raw, arrays=["starts"]), registry).select(*METRIC_COLUMNS)


def late_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published counter that late reports change, with the signed correction to add to the store.

    A late report can also lower a counter: it may move a user's first report
    to another hour, day or version.
    """
    raw, registry = read_table(spark, tables_dir, "report_messages"), read_table(spark, tables_dir, "user_registry")
    published, restated = (daily_metrics(kept_reports(raw, arrays=["starts"], late=late), registry) for late in (False, True))
    keys, none = METRIC_COLUMNS[:-1], F.lit(0).cast("bigint")
    both = published.select(*keys, F.col("value").alias("published"), none.alias("restated")).unionByName(
        restated.select(*keys, none.alias("published"), F.col("value").alias("restated")))
    sums = both.groupBy(*keys).agg(F.sum("published").alias("published"), F.sum("restated").alias("restated"))
    return sums.where("published != restated").withColumn("correction", F.col("restated") - F.col("published"))


def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users per day and hour under the dims of their first report in the hour."""
    hours = hour_firsts(_kept(spark, tables_dir))
    return hourly_active(hours).select("app_key", "day", "pkg_id", "app_version", "app_channel",
                                       "hour", F.col("users").cast("bigint"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users per day under the dims of their first report that day."""
    days = day_firsts(hour_firsts(_kept(spark, tables_dir)))
    return daily_active(days).select("app_key", "day", "pkg_id", "app_version", "app_channel",
                                     F.col("users").cast("bigint"))


def first_active_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users by the hour of their first report that day."""
    days = day_firsts(hour_firsts(_kept(spark, tables_dir)))
    return first_hour_active(days).select("app_key", "day", "pkg_id", "app_version",
                                          "app_channel", "hour", F.col("users").cast("bigint"))


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users absent from the registry, counted at their first report, by hour and 'all'."""
    users = user_firsts(day_firsts(hour_firsts(_kept(spark, tables_dir))))
    registry = read_table(spark, tables_dir, "user_registry")
    return new_user_counts(users, registry).select(
        "app_key", "day", "pkg_id", "app_version", "app_channel", "bucket",
        F.col("users").cast("bigint"))


def app_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches dated on the report's day, by launch hour and 'all'."""
    kept = _kept(spark, tables_dir, arrays=["starts"], distinct=True)
    return start_counts(kept).select("app_key", "day", "pkg_id", "app_version", "app_channel",
                                     "bucket", F.col("starts").cast("bigint"))


def user_registry_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry grown by every never-seen user; existing rows unchanged."""
    kept = _kept(spark, tables_dir, extra={"clientId": "client_id"})
    carry = ("client_id",)
    users = user_firsts(day_firsts(hour_firsts(kept, carry), carry), carry)
    registry = read_table(spark, tables_dir, "user_registry")
    added = registry_additions(users, registry)
    return registry.select(*added.columns).unionByName(added)


def package_dictionary_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The package dictionary grown by first-seen packages; existing rows unchanged."""
    kept = _kept(spark, tables_dir, extra={"appName": "app_name", "deviceType": "device_type"})
    packages = read_table(spark, tables_dir, "package_dict")
    added = package_additions(kept, packages)
    return packages.select("pkg_id", "app_name", "app_platform", "product_key").unionByName(added)


def daily_metric_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users, new users and launches side by side per dims and day, 0 where absent.

    Only the three day totals are computed (no hourly buckets), from one
    shared decode, and set side by side with one conditional aggregation
    instead of outer joins.
    """
    kept = kept_reports(read_table(spark, tables_dir, "report_messages"), arrays=["starts"])
    registry = read_table(spark, tables_dir, "user_registry")
    keys = ["app_key", "day", "pkg_id", "app_version", "app_channel"]
    days = day_firsts(hour_firsts(kept))
    active = daily_active(days).select(*keys, F.lit("a").alias("m"), F.col("users").alias("v"))
    fresh = user_firsts(days).join(registry.select(*USER), on=USER, how="left_anti")
    new = _count_by(fresh, None, "users").select(*keys, F.lit("n").alias("m"), F.col("users").alias("v"))
    starts = start_hourly(kept).groupBy(*keys).agg(F.sum("starts").alias("v")).select(*keys, F.lit("s").alias("m"), "v")
    tall = active.unionByName(new).unionByName(starts)
    wide = tall.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("m") == tag, F.col("v")).otherwise(0)).cast("bigint").alias(name)
          for tag, name in (("a", "active_users"), ("n", "new_users"), ("s", "starts"))])
    return wide.select(*keys, "active_users", "new_users", "starts")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same definitions as plain SQL over the landed tables, used by the tests
# as an independent statement of what the jobs compute.

KEPT_REPORTS_SQL = """
WITH rec AS (
  SELECT topic_partition, msg_offset, arrival_ts, value FROM report_messages
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
), obj AS (
  SELECT * FROM rec
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), fields AS (
  SELECT topic_partition, msg_offset, arrival_ts, value,
    try_strptime(json_extract_string(value, '$.reportTime'), '%Y-%m-%d %H:%M:%S') AS report_time,
    json_extract_string(value, '$.appKey') AS app_key,
    json_extract_string(value, '$.pkgId') AS pkg_id,
    json_extract_string(value, '$.clientIdMd5') AS client_id_md5,
    json_extract_string(value, '$.appVersion') AS v,
    json_extract_string(value, '$.appChannel') AS c
  FROM obj
), kept AS (
  SELECT topic_partition, msg_offset, arrival_ts, value, report_time, app_key, pkg_id, client_id_md5,
    CASE WHEN v IS NULL OR v IN ('', 'null') THEN 'null' ELSE v END AS app_version,
    CASE WHEN c IS NULL OR c IN ('', 'null') THEN 'null' ELSE c END AS app_channel,
    CAST(report_time AS DATE) AS day, strftime(report_time, '%H') AS hour
  FROM fields
  WHERE report_time IS NOT NULL AND CAST(report_time AS DATE) = CAST(arrival_ts AS DATE)
    AND app_key IS NOT NULL AND pkg_id IS NOT NULL AND client_id_md5 IS NOT NULL
), hour_first AS (
  SELECT * FROM kept QUALIFY row_number() OVER (
    PARTITION BY app_key, pkg_id, client_id_md5, day, hour ORDER BY report_time, msg_offset, topic_partition) = 1
), day_first AS (
  SELECT * FROM kept QUALIFY row_number() OVER (
    PARTITION BY app_key, pkg_id, client_id_md5, day ORDER BY report_time, msg_offset, topic_partition) = 1
), user_first AS (
  SELECT * FROM kept QUALIFY row_number() OVER (
    PARTITION BY app_key, pkg_id, client_id_md5 ORDER BY report_time, msg_offset, topic_partition) = 1
), fresh AS (
  SELECT u.* FROM user_first u ANTI JOIN user_registry r
    ON u.app_key = r.app_key AND u.pkg_id = r.pkg_id AND u.client_id_md5 = r.client_id_md5
), new_hourly AS (
  SELECT app_key, day, pkg_id, app_version, app_channel, hour AS bucket, count(*) AS users
  FROM fresh GROUP BY ALL
), start_rows AS (
  SELECT app_key, day, pkg_id, app_version, app_channel,
    try_strptime(unnest(json_extract_string(value, '$.starts[*].time')), '%Y-%m-%d %H:%M:%S') AS st
  FROM kept
), start_hourly AS (
  SELECT app_key, day, pkg_id, app_version, app_channel, strftime(st, '%H') AS bucket, count(*) AS starts
  FROM start_rows WHERE CAST(st AS DATE) = day GROUP BY ALL
)
"""

HOURLY_ACTIVE_USERS_SQL = KEPT_REPORTS_SQL + """
SELECT app_key, day, pkg_id, app_version, app_channel, hour, CAST(count(*) AS BIGINT) AS users
FROM hour_first GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = KEPT_REPORTS_SQL + """
SELECT app_key, day, pkg_id, app_version, app_channel, CAST(count(*) AS BIGINT) AS users
FROM day_first GROUP BY ALL
"""

FIRST_ACTIVE_HOUR_SQL = KEPT_REPORTS_SQL + """
SELECT app_key, day, pkg_id, app_version, app_channel, hour, CAST(count(*) AS BIGINT) AS users
FROM day_first GROUP BY ALL
"""

NEW_USERS_SQL = KEPT_REPORTS_SQL + """
SELECT app_key, day, pkg_id, app_version, app_channel, bucket, CAST(users AS BIGINT) AS users FROM new_hourly
UNION ALL
SELECT app_key, day, pkg_id, app_version, app_channel, 'all', CAST(sum(users) AS BIGINT) FROM new_hourly GROUP BY ALL
"""

APP_STARTS_SQL = KEPT_REPORTS_SQL + """
SELECT app_key, day, pkg_id, app_version, app_channel, bucket, CAST(starts AS BIGINT) AS starts FROM start_hourly
UNION ALL
SELECT app_key, day, pkg_id, app_version, app_channel, 'all', CAST(sum(starts) AS BIGINT) FROM start_hourly GROUP BY ALL
"""

REPORT_DAILY_METRICS_SQL = KEPT_REPORTS_SQL + """
SELECT app_key, 'active_user' AS metric, day, pkg_id, app_version, app_channel, hour AS bucket,
       CAST(count(*) AS BIGINT) AS value FROM hour_first GROUP BY ALL
UNION ALL
SELECT app_key, 'active_user', day, pkg_id, app_version, app_channel, 'all', CAST(count(*) AS BIGINT)
FROM day_first GROUP BY ALL
UNION ALL
SELECT app_key, 'active_user_uniq', day, pkg_id, app_version, app_channel, hour, CAST(count(*) AS BIGINT)
FROM day_first GROUP BY ALL
UNION ALL
SELECT app_key, 'new_user', day, pkg_id, app_version, app_channel, bucket, CAST(users AS BIGINT) FROM new_hourly
UNION ALL
SELECT app_key, 'new_user', day, pkg_id, app_version, app_channel, 'all', CAST(sum(users) AS BIGINT)
FROM new_hourly GROUP BY ALL
UNION ALL
SELECT app_key, 'start_times', day, pkg_id, app_version, app_channel, bucket, CAST(starts AS BIGINT) FROM start_hourly
UNION ALL
SELECT app_key, 'start_times', day, pkg_id, app_version, app_channel, 'all', CAST(sum(starts) AS BIGINT)
FROM start_hourly GROUP BY ALL
"""

USER_REGISTRY_UPDATE_SQL = KEPT_REPORTS_SQL.replace(
    "json_extract_string(value, '$.clientIdMd5') AS client_id_md5,",
    "json_extract_string(value, '$.clientIdMd5') AS client_id_md5, json_extract_string(value, '$.clientId') AS client_id,"
).replace("SELECT topic_partition, msg_offset, arrival_ts, value, report_time, app_key, pkg_id, client_id_md5,",
          "SELECT topic_partition, msg_offset, arrival_ts, value, report_time, app_key, pkg_id, client_id_md5, client_id,"
          ) + """
SELECT row_key, app_key, pkg_id, client_id_md5, client_id, reg_date, app_version, app_channel FROM user_registry
UNION ALL
SELECT app_key || '#' || pkg_id || '#' || client_id_md5, app_key, pkg_id, client_id_md5, client_id, day,
       app_version, app_channel
FROM fresh
"""

PACKAGE_DICTIONARY_UPDATE_SQL = KEPT_REPORTS_SQL + """
, pkg_first AS (
  SELECT pkg_id, json_extract_string(value, '$.appName') AS n, json_extract_string(value, '$.deviceType') AS t,
         app_key AS k
  FROM kept QUALIFY row_number() OVER (PARTITION BY pkg_id ORDER BY report_time, msg_offset, topic_partition) = 1
)
SELECT pkg_id, app_name, app_platform, product_key FROM package_dict
UNION ALL
SELECT pkg_id, CASE WHEN n IS NULL OR n IN ('', 'null') THEN 'null' ELSE n END,
       CASE WHEN t IS NULL OR t IN ('', 'null') THEN 'null' ELSE t END,
       CASE WHEN k IS NULL OR k IN ('', 'null') THEN 'null' ELSE k END
FROM pkg_first WHERE pkg_id NOT IN (SELECT pkg_id FROM package_dict)
"""

DAILY_METRIC_WIDE_SQL = "WITH m AS (" + REPORT_DAILY_METRICS_SQL + """)
SELECT app_key, day, pkg_id, app_version, app_channel,
       CAST(sum(CASE WHEN metric = 'active_user' THEN value ELSE 0 END) AS BIGINT) AS active_users,
       CAST(sum(CASE WHEN metric = 'new_user' THEN value ELSE 0 END) AS BIGINT) AS new_users,
       CAST(sum(CASE WHEN metric = 'start_times' THEN value ELSE 0 END) AS BIGINT) AS starts
FROM m WHERE bucket = 'all' GROUP BY ALL
"""

# Reference SQL (DuckDB): the metrics with and without late reports, side by side.
LATE_REPORT_CORRECTIONS_SQL = "WITH p AS (" + REPORT_DAILY_METRICS_SQL + "), r AS (" + REPORT_DAILY_METRICS_SQL.replace(
    "CAST(report_time AS DATE) = CAST(arrival_ts AS DATE)", "CAST(report_time AS DATE) <= CAST(arrival_ts AS DATE)") + """)
SELECT app_key, metric, day, pkg_id, app_version, app_channel, bucket, coalesce(p.value, 0) AS published,
       coalesce(r.value, 0) AS restated, coalesce(r.value, 0) - coalesce(p.value, 0) AS correction
FROM p FULL JOIN r USING (app_key, metric, day, pkg_id, app_version, app_channel, bucket)
WHERE coalesce(p.value, 0) <> coalesce(r.value, 0)
"""
