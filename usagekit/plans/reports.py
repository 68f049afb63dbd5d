"""Per-record jobs over the app report topic: decoding, quarantine, nested rows,
calendar keys, time shifts, report counts and joins to the registry and dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.functions.calendar import calendar_fields, durations, shifted_periods
from usagekit.functions.columns import blank_label, hour_start, hour_text, parse_time
from usagekit.operators.records import POSITION, distinct_positions, parse_records, report_records
from usagekit.plans.usage import kept_reports
from usagekit.schemas import REPORT_ARRAYS, REPORT_SCALARS, report_schema
from usagekit.sources.tables import read_table

def epoch_millis_utc(ms: str):
    """Epoch milliseconds as a zone-less UTC wall-clock timestamp (session zone plays no part)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", F.col(ms), epoch)


QUARANTINE_REASONS = ["null_value", "not_json", "no_time", "bad_time", "no_user"]


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_messages")


def decode_reports(raw: DataFrame) -> DataFrame:
    """Distinct report records with every scalar field, the parsed time and the three arrays."""
    recs = report_records(raw, REPORT_SCALARS, list(REPORT_ARRAYS))
    return recs.select(
        *POSITION, "arrival_ts", *REPORT_SCALARS,
        parse_time("reportTime").alias("report_time"),
        *[F.coalesce(F.col(a), F.array().cast(t)).alias(a) for a, t in REPORT_ARRAYS.items()])


def parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report records decoded: scalars, parsed time and nested arrays."""
    return decode_reports(_reports(spark, tables_dir))


def rejection_reason(value: str = "value") -> Column:
    """First reason a decoded report is rejected, or null when it is valid.

    Needs the ``is_object`` flag and the reportTime, appKey, pkgId and
    clientIdMd5 fields of :func:`parse_records`.
    """
    return (F.when(F.col(value).isNull(), "null_value")
            .when(~F.col("is_object"), "not_json")
            .when(F.col("reportTime").isNull(), "no_time")
            .when(parse_time("reportTime").isNull(), "bad_time")
            .when(F.col("appKey").isNull() | F.col("pkgId").isNull()
                  | F.col("clientIdMd5").isNull(), "no_user"))


def quarantine(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Every distinct record with the first reason it is rejected, or a null reason when valid."""
    parsed = parse_records(raw, report_schema(["reportTime", "appKey", "pkgId", "clientIdMd5"], []),
                           keep=[*POSITION, "value"])
    checked = parsed.select(*POSITION, "value", rejection_reason().alias("reason"))
    return distinct_positions(checked) if distinct else checked


def report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct report record with its rejection reason (null when valid)."""
    return quarantine(_reports(spark, tables_dir))


def write_quarantine(checked: DataFrame, rejected_path: str) -> DataFrame:
    """Write rejected rows to a quarantine folder and return the valid rows."""
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejected_path)
    return checked.where(F.col("reason").isNull())


def app_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31 scalar fields only; the nested arrays are never decoded."""
    return report_records(_reports(spark, tables_dir), REPORT_SCALARS, [],
                          keep=POSITION).select(*POSITION, *REPORT_SCALARS)


def page_view_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page visit in report histories, with durations and order flag."""
    recs = report_records(_reports(spark, tables_dir), ["appKey"], ["histories"], keep=POSITION)
    views = recs.select(*POSITION, "appKey", F.posexplode("histories").alias("pos", "h"))
    d = durations("h.enterTime", "h.exitTime")
    return views.select(*POSITION, F.col("pos").cast("int").alias("pos"),
                        F.col("h.page").alias("page"),
                        F.col("h.enterTime").alias("enter_ms"), F.col("h.exitTime").alias("exit_ms"),
                        d["duration_ms"].alias("duration_ms"), d["duration_s"].alias("duration_s"),
                        d["exit_after_enter"].alias("exit_after_enter"))


def report_start_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per launch in a report's starts list."""
    recs = report_records(_reports(spark, tables_dir), ["clientIdMd5"], ["starts"], keep=POSITION)
    rows = recs.select(*POSITION, "clientIdMd5", F.posexplode("starts").alias("pos", "s"))
    return rows.select(*POSITION, F.col("pos").cast("int").alias("pos"),
                       F.col("clientIdMd5").alias("client_id_md5"),
                       F.col("s.time").alias("start_text"),
                       parse_time("s.time").alias("start_time"))


def report_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per in-app event in a report's events list."""
    recs = report_records(_reports(spark, tables_dir), ["appKey"], ["events"], keep=POSITION)
    rows = recs.select(*POSITION, "appKey", F.posexplode("events").alias("pos", "e"))
    return rows.select(*POSITION, F.col("pos").cast("int").alias("pos"),
                       F.col("appKey").alias("app_key"), F.col("e.eventId").alias("event_id"),
                       F.col("e.time").alias("event_ms"),
                       epoch_millis_utc("e.time").alias("event_time"))


def _timed(spark: SparkSession, tables_dir: str, strings: list[str] | None = None) -> DataFrame:
    """Distinct JSON-object reports whose reportTime parses, with ``report_time``."""
    fields = ["reportTime", *(strings or [])]
    recs = report_records(_reports(spark, tables_dir), fields, [])
    return recs.withColumn("report_time", parse_time("reportTime")).where("report_time IS NOT NULL")


def report_calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of each report time, ISO week and week-year included."""
    recs = _timed(spark, tables_dir)
    cal = calendar_fields("report_time")
    return recs.select(*POSITION, "report_time", *[c.alias(n) for n, c in cal.items()])


def report_shifted_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report time shifted back by an hour, a day, a week and a month."""
    recs = _timed(spark, tables_dir)
    sh = shifted_periods("report_time")
    return recs.select(*POSITION, "report_time", *[c.alias(n) for n, c in sh.items()])


def same_day_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports dated on their arrival day; late and future-dated ones are dropped."""
    recs = _timed(spark, tables_dir, ["clientIdMd5"])
    return recs.where(F.to_date("report_time") == F.to_date("arrival_ts")).select(
        *POSITION, "arrival_ts", "report_time", F.col("clientIdMd5").alias("client_id_md5"))


def reports_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports per hour of report time."""
    recs = _timed(spark, tables_dir)
    return recs.groupBy(hour_start("report_time").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("reports"))


DIMENSION_FIELDS = {"appKey": "app_key", "pkgId": "pkg_id", "appVersion": "app_version",
                    "appChannel": "app_channel", "deviceType": "device_type"}


def reports_by_dimension(spark: SparkSession, tables_dir: str, dims: dict[str, str] | None = None,
                         weight: int = 1) -> DataFrame:
    """Reports (not users) per day, hour and labelled dimensions, each report counting ``weight``.

    ``dims`` maps payload fields to output names (all five by default); a
    variant that drops the app key and counts 2 per report passes both.
    """
    fields = DIMENSION_FIELDS if dims is None else dims
    recs = _timed(spark, tables_dir, list(fields))
    return (recs.groupBy(F.to_date("report_time").alias("day"),
                         hour_text("report_time").alias("hour"),
                         *[blank_label(k).alias(v) for k, v in fields.items()])
            .agg((F.count(F.lit(1)) * weight).alias("reports")))


def hourly_client_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per day and hour, pivoted to d00..d23 with zeros. A clientId sent as a number is no client."""
    texts = _reports(spark, tables_dir).where(F.col("value").rlike(r'(?<!\\)"clientId"\s*:\s*"'))
    recs = report_records(texts, ["reportTime", "clientId"], [], keep=POSITION, distinct=False)
    timed = recs.select(parse_time("reportTime").alias("t"), "clientId") \
        .where("t IS NOT NULL AND clientId IS NOT NULL")
    pairs = timed.select(F.to_date("t").alias("day"),
                         F.concat(F.lit("d"), hour_text("t")).alias("hour_code"),
                         "clientId").distinct()
    return hour_matrix(pairs.groupBy("day", "hour_code").agg(F.count(F.lit(1)).alias("n")))


HOUR_CODES = [f"d{h:02d}" for h in range(24)]


def hour_matrix(counts: DataFrame) -> DataFrame:
    """Pivot (day, hour_code, n) to one row per day with d00..d23, zero-filled."""
    wide = counts.groupBy("day").pivot("hour_code", HOUR_CODES).agg(F.sum("n"))
    return wide.select("day", *[F.coalesce(F.col(h), F.lit(0)).cast("bigint").alias(h)
                                for h in HOUR_CODES])


def reports_with_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with their package dictionary fields (null for unknown packages)."""
    recs = report_records(_reports(spark, tables_dir), ["pkgId"], [], keep=POSITION)
    packages = read_table(spark, tables_dir, "package_dict")
    joined = recs.join(packages, recs["pkgId"] == packages["pkg_id"], "left")
    return joined.select(*POSITION, recs["pkgId"].alias("pkg_id"), "app_name", "app_platform",
                         "product_key")


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_registry")


def registered_user_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of registered users with days since registration."""
    recs = _timed(spark, tables_dir, ["appKey", "pkgId", "clientIdMd5"])
    reg = _registry(spark, tables_dir)
    joined = recs.join(reg, (recs["appKey"] == reg["app_key"]) & (recs["pkgId"] == reg["pkg_id"])
                       & (recs["clientIdMd5"] == reg["client_id_md5"]), "inner")
    return joined.select(*POSITION, "row_key", "reg_date",
                         F.to_date("report_time").alias("report_day"),
                         F.datediff(F.to_date("report_time"), F.col("reg_date")).alias("days_since"))


def inactive_registered_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered users without any valid report."""
    recs = report_records(_reports(spark, tables_dir), ["reportTime", "appKey", "pkgId", "clientIdMd5"],
                          [], keep=POSITION, distinct=False)
    active = recs.where(parse_time("reportTime").isNotNull()).select(
        F.col("appKey").alias("app_key"), F.col("pkgId").alias("pkg_id"),
        F.col("clientIdMd5").alias("client_id_md5")).distinct()  # else a busy user's reports meet in one task
    reg = _registry(spark, tables_dir)
    return reg.join(active, ["app_key", "pkg_id", "client_id_md5"], "left_anti") \
        .select("row_key", "app_key", "pkg_id", "reg_date")


def _reporting_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = report_records(_reports(spark, tables_dir), ["appKey", "pkgId", "clientIdMd5"], [],
                          keep=POSITION)
    return recs.where("appKey IS NOT NULL AND pkgId IS NOT NULL AND clientIdMd5 IS NOT NULL").select(
        F.col("appKey").alias("app_key"), F.col("pkgId").alias("pkg_id"),
        F.col("clientIdMd5").alias("client_id_md5"))


def registry_activity_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered and reporting users side by side: registration date and report count."""
    keys = ["app_key", "pkg_id", "client_id_md5"]
    counts = _reporting_users(spark, tables_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"))
    reg = _registry(spark, tables_dir).select(*keys, "reg_date")
    joined = reg.join(counts, keys, "full")
    return joined.select(*keys, "reg_date", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"))


def flag_known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reporting user flagged as present in the registry or not."""
    keys = ["app_key", "pkg_id", "client_id_md5"]
    users = _reporting_users(spark, tables_dir).distinct()
    known = _registry(spark, tables_dir).select(*keys).distinct().withColumn("known", F.lit(True))
    return users.join(known, keys, "left").select(*keys, F.coalesce("known", F.lit(False)).alias("known"))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per app and day (1% relative standard deviation)."""
    kept = kept_reports(_reports(spark, tables_dir), distinct=False)
    user = F.concat_ws("\u0001", "app_key", "pkg_id", "client_id_md5")
    return kept.groupBy("app_key", "day").agg(
        F.approx_count_distinct(user, 0.01).cast("double").alias("users_estimate"))


def approx_page_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of page-view duration per app."""
    views = page_view_durations_with_app(spark, tables_dir)
    return views.groupBy("app_key").agg(
        F.count(F.lit(1)).alias("views"),
        F.percentile_approx("duration_ms", F.array(F.lit(0.5), F.lit(0.9)), 10000).alias("q")) \
        .select("app_key", "views", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def page_view_durations_with_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view durations with their app key (views without either dropped)."""
    recs = report_records(_reports(spark, tables_dir), ["appKey"], ["histories"], keep=POSITION)
    views = recs.select(F.col("appKey").alias("app_key"), F.explode("histories").alias("h"))
    d = durations("h.enterTime", "h.exitTime")
    return views.select("app_key", d["duration_ms"].alias("duration_ms")) \
        .where("app_key IS NOT NULL AND duration_ms IS NOT NULL")




# Reference SQL (DuckDB) for the report count per hour.
REPORTS_PER_HOUR_SQL = """
WITH rec AS (
  SELECT topic_partition, msg_offset, value FROM report_messages
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
), t AS (
  SELECT try_strptime(json_extract_string(value, '$.reportTime'), '%Y-%m-%d %H:%M:%S') AS ts FROM rec
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
)
SELECT date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS reports FROM t
WHERE ts IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): every distinct record with its first rejection reason.
REPORT_QUARANTINE_SQL = """
WITH rec AS (
  SELECT topic_partition, msg_offset, value FROM report_messages
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
), j AS (
  SELECT *, json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS obj
  FROM rec
)
SELECT topic_partition, msg_offset, value,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN NOT obj THEN 'not_json'
       WHEN json_extract_string(CASE WHEN obj THEN value END, '$.reportTime') IS NULL THEN 'no_time'
       WHEN try_strptime(json_extract_string(CASE WHEN obj THEN value END, '$.reportTime'),
                         '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
       WHEN json_extract_string(CASE WHEN obj THEN value END, '$.appKey') IS NULL
         OR json_extract_string(CASE WHEN obj THEN value END, '$.pkgId') IS NULL
         OR json_extract_string(CASE WHEN obj THEN value END, '$.clientIdMd5') IS NULL THEN 'no_user'
  END AS reason
FROM j
"""

# Reference SQL (DuckDB): distinct clients per day and hour, d00..d23.
HOURLY_CLIENT_MATRIX_SQL = """
WITH rec AS (
  SELECT value FROM report_messages
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), t AS (
  SELECT try_strptime(json_extract_string(value, '$.reportTime'), '%Y-%m-%d %H:%M:%S') AS ts,
         json_extract_string(value, '$.clientId') AS c FROM rec
), p AS (
  SELECT DISTINCT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS h, c FROM t
  WHERE ts IS NOT NULL AND c IS NOT NULL
)
SELECT day, """ + ", ".join(f"CAST(count(*) FILTER (WHERE h = {h}) AS BIGINT) AS d{h:02d}" for h in range(24)) + """
FROM p GROUP BY day
"""

# Reference SQL (DuckDB): registered and reporting users side by side.
REGISTRY_ACTIVITY_FULL_JOIN_SQL = """
WITH rec AS (
  SELECT value FROM report_messages
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
), u AS (
  SELECT json_extract_string(value, '$.appKey') AS app_key, json_extract_string(value, '$.pkgId') AS pkg_id,
         json_extract_string(value, '$.clientIdMd5') AS client_id_md5
  FROM rec WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), c AS (
  SELECT app_key, pkg_id, client_id_md5, count(*) AS reports FROM u
  WHERE app_key IS NOT NULL AND pkg_id IS NOT NULL AND client_id_md5 IS NOT NULL GROUP BY ALL
)
SELECT coalesce(r.app_key, c.app_key) AS app_key, coalesce(r.pkg_id, c.pkg_id) AS pkg_id,
       coalesce(r.client_id_md5, c.client_id_md5) AS client_id_md5, r.reg_date,
       CAST(coalesce(c.reports, 0) AS BIGINT) AS reports
FROM user_registry r FULL JOIN c
  ON r.app_key = c.app_key AND r.pkg_id = c.pkg_id AND r.client_id_md5 = c.client_id_md5
"""

# Reference SQL (DuckDB): one row per page visit with durations and order flags.
PAGE_VIEW_DURATIONS_SQL = """
WITH rec AS (
  SELECT topic_partition, msg_offset, value FROM report_messages
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
), h AS (
  SELECT topic_partition, msg_offset, unnest(range(CAST(json_array_length(value, '$.histories') AS BIGINT))) AS pos, value
  FROM rec
), v AS (
  SELECT topic_partition, msg_offset, CAST(pos AS INTEGER) AS pos,
    json_extract_string(value, '$.histories[' || pos || '].page') AS page,
    TRY_CAST(json_extract(value, '$.histories[' || pos || '].enterTime') AS BIGINT) AS enter_ms,
    TRY_CAST(json_extract(value, '$.histories[' || pos || '].exitTime') AS BIGINT) AS exit_ms
  FROM h
)
SELECT topic_partition, msg_offset, pos, page, enter_ms, exit_ms,
  CASE WHEN enter_ms >= 0 AND exit_ms IS NOT NULL THEN exit_ms - enter_ms END AS duration_ms,
  CASE WHEN enter_ms >= 0 AND exit_ms IS NOT NULL THEN CAST(trunc((exit_ms - enter_ms) / 1000) AS BIGINT) END AS duration_s,
  CASE WHEN enter_ms IS NOT NULL AND exit_ms IS NOT NULL THEN exit_ms > enter_ms END AS exit_after_enter
FROM v
"""

_TIMED_REPORTS_SQL = """
WITH rec AS (
  SELECT topic_partition, msg_offset, arrival_ts, value FROM report_messages
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
), t AS (
  SELECT *, try_strptime(json_extract_string(value, '$.reportTime'), '%Y-%m-%d %H:%M:%S') AS report_time FROM rec
)
"""

# Reference SQL (DuckDB): calendar fields with the ISO week and week-year.
REPORT_CALENDAR_KEYS_SQL = _TIMED_REPORTS_SQL + """
SELECT topic_partition, msg_offset, report_time, CAST(year(report_time) AS INTEGER) AS year,
       CAST(quarter(report_time) AS INTEGER) AS quarter, strftime(report_time, '%m') AS month,
       strftime(report_time, '%d') AS day, strftime(report_time, '%H') AS hour,
       strftime(report_time, '%V') AS iso_week, CAST(isoyear(report_time) AS INTEGER) AS iso_year
FROM t WHERE report_time IS NOT NULL
"""

# Reference SQL (DuckDB): report time shifted by an hour, a day, a week and a calendar month.
REPORT_SHIFTED_PERIODS_SQL = _TIMED_REPORTS_SQL + """
SELECT topic_partition, msg_offset, report_time, report_time - INTERVAL 1 HOUR AS last_hour,
       report_time - INTERVAL 1 DAY AS last_day, report_time - INTERVAL 7 DAY AS last_week,
       report_time - INTERVAL 1 MONTH AS last_month, CAST(report_time - INTERVAL 1 DAY AS DATE) AS prev_date
FROM t WHERE report_time IS NOT NULL
"""

# Reference SQL (DuckDB): reports of registered users with days since registration.
REGISTERED_USER_REPORTS_SQL = _TIMED_REPORTS_SQL + """
SELECT t.topic_partition, t.msg_offset, r.row_key, r.reg_date, CAST(t.report_time AS DATE) AS report_day,
       CAST(date_diff('day', r.reg_date, CAST(t.report_time AS DATE)) AS INTEGER) AS days_since
FROM t JOIN user_registry r
  ON json_extract_string(t.value, '$.appKey') = r.app_key AND json_extract_string(t.value, '$.pkgId') = r.pkg_id
 AND json_extract_string(t.value, '$.clientIdMd5') = r.client_id_md5
WHERE t.report_time IS NOT NULL
"""

# Reference SQL (DuckDB): reports dated on their arrival day.
SAME_DAY_REPORTS_SQL = _TIMED_REPORTS_SQL + """
SELECT topic_partition, msg_offset, arrival_ts, report_time, json_extract_string(value, '$.clientIdMd5') AS client_id_md5
FROM t WHERE report_time IS NOT NULL AND CAST(report_time AS DATE) = CAST(arrival_ts AS DATE)
"""

_OBJECT_REPORTS_SQL = """
WITH rec AS (
  SELECT topic_partition, msg_offset, arrival_ts, value FROM report_messages
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY value) = 1
)
"""

# Reference SQL (DuckDB): reports per day, hour and labelled dimensions.
REPORTS_BY_DIMENSION_SQL = _TIMED_REPORTS_SQL + """
, d AS (
  SELECT report_time, """ + ", ".join(
    f"CASE WHEN json_extract_string(value, '$.{k}') IS NULL OR json_extract_string(value, '$.{k}') IN ('', 'null') "
    f"THEN 'null' ELSE json_extract_string(value, '$.{k}') END AS {v}"
    for k, v in (("appKey", "app_key"), ("pkgId", "pkg_id"), ("appVersion", "app_version"),
                 ("appChannel", "app_channel"), ("deviceType", "device_type"))) + """
  FROM t WHERE report_time IS NOT NULL
)
SELECT CAST(report_time AS DATE) AS day, strftime(report_time, '%H') AS hour, app_key, pkg_id, app_version,
       app_channel, device_type, CAST(count(*) AS BIGINT) AS reports
FROM d GROUP BY ALL
"""

# Reference SQL (DuckDB): reports with their package dictionary fields.
REPORTS_WITH_PACKAGE_SQL = _OBJECT_REPORTS_SQL + """
SELECT r.topic_partition, r.msg_offset, json_extract_string(r.value, '$.pkgId') AS pkg_id,
       p.app_name, p.app_platform, p.product_key
FROM rec r LEFT JOIN package_dict p ON json_extract_string(r.value, '$.pkgId') = p.pkg_id
"""

# Reference SQL (DuckDB): registered users without a valid report.
INACTIVE_REGISTERED_USERS_SQL = _TIMED_REPORTS_SQL + """
SELECT row_key, app_key, pkg_id, reg_date FROM user_registry r
WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.report_time IS NOT NULL AND json_extract_string(t.value, '$.appKey') = r.app_key
    AND json_extract_string(t.value, '$.pkgId') = r.pkg_id
    AND json_extract_string(t.value, '$.clientIdMd5') = r.client_id_md5)
"""

# Reference SQL (DuckDB): reporting users flagged against the registry.
FLAG_KNOWN_USERS_SQL = _OBJECT_REPORTS_SQL + """
, u AS (
  SELECT DISTINCT json_extract_string(value, '$.appKey') AS app_key, json_extract_string(value, '$.pkgId') AS pkg_id,
         json_extract_string(value, '$.clientIdMd5') AS client_id_md5 FROM rec
)
SELECT u.app_key, u.pkg_id, u.client_id_md5,
       EXISTS (SELECT 1 FROM user_registry r WHERE r.app_key = u.app_key AND r.pkg_id = u.pkg_id
               AND r.client_id_md5 = u.client_id_md5) AS known
FROM u WHERE app_key IS NOT NULL AND pkg_id IS NOT NULL AND client_id_md5 IS NOT NULL
"""

# Reference SQL (DuckDB): one row per launch in the starts list.
REPORT_START_ROWS_SQL = _OBJECT_REPORTS_SQL + """
, s AS (
  SELECT topic_partition, msg_offset, json_extract_string(value, '$.clientIdMd5') AS client_id_md5,
         unnest(range(CAST(coalesce(json_array_length(value, '$.starts'), 0) AS BIGINT))) AS pos, value
  FROM rec
)
SELECT topic_partition, msg_offset, CAST(pos AS INTEGER) AS pos, client_id_md5,
       json_extract_string(value, '$.starts[' || pos || '].time') AS start_text,
       try_strptime(json_extract_string(value, '$.starts[' || pos || '].time'), '%Y-%m-%d %H:%M:%S') AS start_time
FROM s
"""

# Reference SQL (DuckDB): one row per in-app event.
REPORT_EVENT_ROWS_SQL = _OBJECT_REPORTS_SQL + """
, e AS (
  SELECT topic_partition, msg_offset, json_extract_string(value, '$.appKey') AS app_key,
         unnest(range(CAST(coalesce(json_array_length(value, '$.events'), 0) AS BIGINT))) AS pos, value
  FROM rec
)
SELECT topic_partition, msg_offset, CAST(pos AS INTEGER) AS pos, app_key,
       json_extract_string(value, '$.events[' || pos || '].eventId') AS event_id,
       TRY_CAST(json_extract(value, '$.events[' || pos || '].time') AS BIGINT) AS event_ms,
       make_timestamp(TRY_CAST(json_extract(value, '$.events[' || pos || '].time') AS BIGINT) * 1000) AS event_time
FROM e
"""

# Reference SQL (DuckDB): the 31 scalar profile fields of each record.
APP_PROFILES_SQL = _OBJECT_REPORTS_SQL + "SELECT topic_partition, msg_offset, " + ", ".join(
    f"json_extract_string(value, '$.{f}') AS \"{f}\"" for f in REPORT_SCALARS) + " FROM rec"
