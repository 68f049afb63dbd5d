"""Blacklist requests found in service log lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagekit.operators.records import decode_json, is_object, payload
from usagekit.schemas import BLACKLIST_SCHEMA, LOG_LINE_SCHEMA
from usagekit.session import new_work_dir
from usagekit.sources.files import load_fields_table, write_fields, write_text
from usagekit.sources.tables import read_table

# The label written in the log before a blacklist request ("blacklist request").
BLACKLIST_LABEL = "黑名单请求"
BLACKLIST_MARKER = ": " + BLACKLIST_LABEL + ":"
BLACKLIST_COLUMNS = ["label", "ip_addr", "cphone", "channel_type", "yzm_type", "enter_date"]


def blacklist_requests(lines: DataFrame, marker: str = BLACKLIST_MARKER, label: str = BLACKLIST_LABEL) -> DataFrame:
    """Lines whose JSON ``log`` holds the marker followed by a JSON request object."""
    outer = lines.select("line_no", decode_json("line", LOG_LINE_SCHEMA).alias("o"))
    logs = outer.where(is_object("o")).select("line_no", payload("o")["log"].alias("log")) \
        .where(F.instr("log", marker) > 0)
    request = F.regexp_replace(F.expr(f"substr(log, instr(log, '{marker}') + {len(marker)})"), r"^\s+|\s+$", "")
    parsed = logs.select("line_no", "log", decode_json(request, BLACKLIST_SCHEMA).alias("r"))
    requests = parsed.where(is_object("r")).select("line_no", "log", payload("r").alias("r"))
    return requests.select(
        "line_no", F.lit(label).alias("label"), F.col("r.ipAddr").alias("ip_addr"),
        F.col("r.cphone").alias("cphone"), F.col("r.channelType").alias("channel_type"),
        F.col("r.yzmType").alias("yzm_type"), F.substring("log", 1, 10).alias("enter_date"))


def blacklist_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklist requests found in the service log table."""
    return blacklist_requests(read_table(spark, tables_dir, "service_logs"))


def write_blacklist(requests: DataFrame, path: str) -> None:
    """Tab-separated lines: label, ip, phone, channel, code type, date."""
    write_text(requests, path, BLACKLIST_COLUMNS, sep="\t")


def blacklist_daily_report(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Requests, phones and addresses per day, channel and code type, from a catalog table loaded with the requests.

    Without a name the table gets a new one. A named table is loaded anew.
    """
    path = new_work_dir(spark, "blacklist")
    write_fields(blacklist_extract(spark, tables_dir), path, BLACKLIST_COLUMNS)
    schema = T.StructType([T.StructField(name, T.StringType()) for name in BLACKLIST_COLUMNS])
    requests = load_fields_table(spark, path, table or f"blacklist_{uuid.uuid4().hex[:12]}", schema, ["enter_date", "cphone"])
    return requests.groupBy("enter_date", "channel_type", "yzm_type").agg(
        F.count("*").alias("requests"), F.count_distinct("cphone").alias("phones"), F.count_distinct("ip_addr").alias("addresses"))


# Reference SQL (DuckDB): blacklist requests following the marker in the log text.
BLACKLIST_EXTRACT_SQL = """
WITH o AS (
  SELECT line_no, json_extract_string(line, '$.log') AS log FROM service_logs
  WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
), r AS (
  SELECT line_no, log,
    regexp_replace(substr(log, strpos(log, ': 黑名单请求:') + length(': 黑名单请求:')), '^\\s+|\\s+$', '', 'g') AS req
  FROM o WHERE strpos(log, ': 黑名单请求:') > 0
)
SELECT line_no, '黑名单请求' AS label, json_extract_string(req, '$.ipAddr') AS ip_addr,
       json_extract_string(req, '$.cphone') AS cphone, json_extract_string(req, '$.channelType') AS channel_type,
       json_extract_string(req, '$.yzmType') AS yzm_type, substr(log, 1, 10) AS enter_date
FROM r WHERE json_valid(req) AND json_type(CASE WHEN json_valid(req) THEN req END) = 'OBJECT'
"""


# Reference SQL (DuckDB): the same groups straight from the extracted requests.
BLACKLIST_DAILY_REPORT_SQL = "SELECT enter_date, channel_type, yzm_type, count(*) AS requests, " \
    "count(DISTINCT cphone) AS phones, count(DISTINCT ip_addr) AS addresses FROM (" + BLACKLIST_EXTRACT_SQL + ") GROUP BY ALL"


def log_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Container log files read as text lines, with a line id unique within this read."""
    from usagekit.sources.files import read_text
    return read_text(spark, path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def blacklist_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Blacklist requests straight from raw log files."""
    return blacklist_requests(log_lines_from_text(spark, path))
