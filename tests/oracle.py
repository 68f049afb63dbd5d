"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["report_messages", "action_messages", "device_events", "device_profiles", "service_logs",
          "user_registry", "package_dict", "metric_cells", "feed_lines", "labelled_points", "page_links"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
