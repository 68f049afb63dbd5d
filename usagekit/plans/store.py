"""Jobs over the keyed daily-metrics store (cells) and the flagship's writes into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.functions.columns import try_long
from usagekit.operators.keyed import (CELL_COLUMNS, add_counters, cells_to_rows, delete_cells, delete_rows,
                                      latest_cells, lookup_latest, rows_to_cells, scan_key_range, scan_key_regex)
from usagekit.plans import usage
from usagekit.plans.usage import METRIC_COLUMNS, metric_row_key, report_daily_metrics
from usagekit.sources.tables import read_table

HOUR_QUALIFIERS = [f"{h:02d}" for h in range(24)]
DEFAULT_WRITE_MS = 1775000000000


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_cells")


def distinct_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct store row key with its number of cells."""
    return _cells(spark, tables_dir).groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"))


def metric_cells_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every store cell."""
    return latest_cells(_cells(spark, tables_dir))


def metric_cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current hour and day counters of each store key as one typed row."""
    quals = {q: f"h{q}" for q in HOUR_QUALIFIERS}
    quals["all"] = "all_count"
    return cells_to_rows(_cells(spark, tables_dir), "d", quals)


def counter_stats(cells: DataFrame) -> DataFrame:
    """Count, mean, population deviation, min and max of current integer counters per key prefix."""
    cur = latest_cells(cells.where(F.col("family") == "d"))
    vals = cur.select(F.substring_index("row_key", "#", 1).alias("group_key"), try_long("value").alias("v")) \
        .where("v IS NOT NULL")
    return vals.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev_pop"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def metric_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of current integer counters per app (key prefix)."""
    return counter_stats(_cells(spark, tables_dir))


def stats_to_cells(stats: DataFrame, version: int) -> DataFrame:
    """Summary cells (family 's': max, min, mean) keyed by group, for writing back to the store."""
    parts = [rows_to_cells(stats, "group_key", "s", F.lit(q), F.col(c), version)
             for q, c in (("max", "max_value"), ("min", "min_value"), ("mean", "mean"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def metric_cells_key_range(spark: SparkSession, tables_dir: str, start: str = "k", stop: str = "r") -> DataFrame:
    """Store cells with start <= row_key < stop in byte order."""
    return scan_key_range(_cells(spark, tables_dir), start, stop)


def metric_cells_key_regex(spark: SparkSession, tables_dir: str,
                           pattern: str = "#new_user#2026-02-1[0-9]#") -> DataFrame:
    """Store cells whose row key contains a match of a pattern."""
    return scan_key_regex(_cells(spark, tables_dir), pattern)


def metric_rows_deleted(spark: SparkSession, tables_dir: str, pattern: str = "#null$") -> DataFrame:
    """The store without the rows whose key matches a pattern."""
    return delete_rows(_cells(spark, tables_dir), pattern=pattern)


def metric_cells_column_deleted(spark: SparkSession, tables_dir: str,
                                targets: list[tuple[str, str]] | None = None) -> DataFrame:
    """The store without every version of the named cells."""
    return delete_cells(_cells(spark, tables_dir), targets or [("m", "updated_by")])


def metric_cells(metrics: DataFrame, write_ms: int = DEFAULT_WRITE_MS) -> DataFrame:
    """Flagship metric rows as 'd' cells: qualifier = bucket, value = count as text."""
    keyed = metrics.withColumn("row_key", metric_row_key(metrics))
    return rows_to_cells(keyed, "row_key", "d", "bucket", "value", write_ms)


def daily_metric_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store row keys of the daily metrics with their number of buckets."""
    metrics = report_daily_metrics(spark, tables_dir)
    return metrics.groupBy(metric_row_key(metrics).alias("row_key")).agg(
        F.count(F.lit(1)).alias("buckets"))


def metric_rows_to_cells(spark: SparkSession, tables_dir: str, write_ms: int = DEFAULT_WRITE_MS) -> DataFrame:
    """Daily metric rows as store cells for a bulk write."""
    return metric_cells(report_daily_metrics(spark, tables_dir), write_ms).select(*CELL_COLUMNS)


def add_metric_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 'd' counters (current value, 0 when not an integer) plus the flagship's deltas."""
    return added_counters(_cells(spark, tables_dir), report_daily_metrics(spark, tables_dir))


def added_counters(cells: DataFrame, metrics: DataFrame) -> DataFrame:
    """The current counters in ``cells``, each with the value of its metric row added."""
    cur = latest_cells(cells.where(F.col("family") == "d"))
    stored = cur.select("row_key", "qualifier", F.coalesce(try_long("value"), F.lit(0)).alias("counter"))
    deltas = metrics.select(metric_row_key(metrics).alias("row_key"), F.col("bucket").alias("qualifier"),
                            F.col("value").alias("counter"))
    return add_counters(stored, deltas, ["row_key", "qualifier"], "counter") \
        .withColumn("counter", F.col("counter").cast("bigint"))


def usage_four_week_change(spark: SparkSession, tables_dir: str, days_back: int = 28) -> DataFrame:
    """Every new usage counter beside the store's counter of four weeks earlier, null where there is no whole number."""
    metrics = report_daily_metrics(spark, tables_dir).withColumn("reported", F.col("day")).withColumn("day", F.date_sub("day", days_back))
    asked = metrics.withColumn("row_key", metric_row_key(metrics)).withColumn("family", F.lit("d")).withColumnRenamed("bucket", "qualifier")
    found = lookup_latest(_cells(spark, tables_dir), asked).withColumn("prior_value", try_long("current"))
    return found.drop("day").withColumnsRenamed({"reported": "day", "qualifier": "bucket"}).select(
        *METRIC_COLUMNS, "prior_value", (F.col("value") - F.col("prior_value")).alias("change"))


def metrics_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON messages for a topic: key = row key + '#' + bucket."""
    from usagekit.sources.messages import to_messages
    metrics = report_daily_metrics(spark, tables_dir)
    payload = metrics.select(
        "app_key", "metric", F.date_format("day", "yyyy-MM-dd").alias("day"), "pkg_id", "app_version",
        "app_channel", "bucket", "value")
    key = F.concat_ws("#", metric_row_key(metrics), F.col("bucket"))
    return to_messages(payload.withColumn("_key", key), "_key", [c for c in payload.columns])


# Reference SQL (DuckDB) for the store jobs.
METRIC_CELLS_LATEST_SQL = """
SELECT row_key, family, qualifier, version, value FROM metric_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
"""

DISTINCT_ROW_KEYS_SQL = """
SELECT row_key, CAST(count(*) AS BIGINT) AS cells FROM metric_cells GROUP BY row_key
"""

# Reference SQL (DuckDB): cells whose row key matches the default pattern.
METRIC_CELLS_KEY_REGEX_SQL = """
SELECT * FROM metric_cells WHERE regexp_matches(row_key, '#new_user#2026-02-1[0-9]#')
"""

# Reference SQL (DuckDB): the store without rows whose key ends in '#null'.
METRIC_ROWS_DELETED_SQL = """
SELECT * FROM metric_cells WHERE NOT regexp_matches(row_key, '#null$')
"""

# Reference SQL (DuckDB): statistics of current integer counters per key prefix.
METRIC_KEY_STATS_SQL = """
WITH cur AS (
  SELECT row_key, value FROM metric_cells WHERE family = 'd'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
), v AS (
  SELECT split_part(row_key, '#', 1) AS group_key, TRY_CAST(value AS BIGINT) AS x FROM cur
  WHERE regexp_full_match(value, '[+-]?[0-9]+')
)
SELECT group_key, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_pop(x) AS stddev_pop,
       min(x) AS min_value, max(x) AS max_value
FROM v WHERE x IS NOT NULL GROUP BY group_key
"""

# Reference SQL (DuckDB): current hour and day counters of each key as one row.
METRIC_CELLS_TO_ROWS_SQL = """
WITH cur AS (
  SELECT row_key, qualifier, value FROM metric_cells WHERE family = 'd'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
), v AS (
  SELECT row_key, qualifier,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS x FROM cur
)
SELECT row_key, """ + ", ".join(f"max(x) FILTER (WHERE qualifier = '{h:02d}') AS h{h:02d}" for h in range(24)) + """,
       max(x) FILTER (WHERE qualifier = 'all') AS all_count
FROM v GROUP BY row_key
"""

# Reference SQL (DuckDB): the store without every version of the default removed cells.
METRIC_CELLS_COLUMN_DELETED_SQL = """
SELECT * FROM metric_cells WHERE NOT (family = 'm' AND qualifier = 'updated_by')
"""

# Reference SQL (DuckDB): the default key range (byte order).
METRIC_CELLS_KEY_RANGE_SQL = """
SELECT * FROM metric_cells WHERE row_key >= 'k' AND row_key < 'r'
"""

_METRIC_KEYS_SQL = "WITH m AS (" + usage.REPORT_DAILY_METRICS_SQL + """), k AS (
  SELECT app_key || '#' || metric || '#' || strftime(day, '%Y-%m-%d') || '#' || pkg_id || '#' || app_version
         || '#' || app_channel AS row_key, bucket, value FROM m
)
"""

# Reference SQL (DuckDB): store keys of the daily metrics with their bucket counts.
DAILY_METRIC_ROW_KEYS_SQL = _METRIC_KEYS_SQL + "SELECT row_key, CAST(count(*) AS BIGINT) AS buckets FROM k GROUP BY row_key"

# Reference SQL (DuckDB): daily metric rows as 'd' cells at the default write time.
METRIC_ROWS_TO_CELLS_SQL = _METRIC_KEYS_SQL + """
SELECT row_key, 'd' AS family, bucket AS qualifier, CAST(1775000000000 AS BIGINT) AS version,
       CAST(value AS VARCHAR) AS value FROM k
"""

# Reference SQL (DuckDB): stored counters plus the daily metrics' counts.
ADD_METRIC_COUNTERS_SQL = _METRIC_KEYS_SQL + """
, cur AS (
  SELECT row_key, qualifier, value FROM metric_cells WHERE family = 'd'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
), both_sides AS (
  SELECT row_key, qualifier,
         coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END, 0) AS c
  FROM cur
  UNION ALL
  SELECT row_key, bucket, value FROM k
)
SELECT row_key, qualifier, CAST(sum(c) AS BIGINT) AS counter FROM both_sides GROUP BY ALL
"""

# Reference SQL (DuckDB): each metric row with the current version of the cell under its key of four weeks earlier.
USAGE_FOUR_WEEK_CHANGE_SQL = "WITH m AS (" + usage.REPORT_DAILY_METRICS_SQL + """), cur AS (
  SELECT row_key, qualifier, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS v
  FROM metric_cells WHERE family = 'd'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) = 1
)
SELECT m.*, cur.v AS prior_value, m.value - cur.v AS change FROM m LEFT JOIN cur ON bucket = qualifier AND row_key =
  concat_ws('#', app_key, metric, strftime(day - INTERVAL 28 DAY, '%Y-%m-%d'), pkg_id, app_version, app_channel)
"""
