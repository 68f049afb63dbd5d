"""Jobs that write their results: the daily metrics run, store write-backs and rewrites.

Each job reads the landed tables, writes to the folders it is given and
returns the paths it wrote. Inputs are never modified: a rewritten store or a
grown registry goes to a new folder, which the caller then switches to.
"""

from __future__ import annotations

import os
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.operators.keyed import CELL_COLUMNS, delete_cells, delete_rows, rows_to_cells
from usagekit.plans import devices, models, reports, store, usage
from usagekit.sources.tables import read_table


def _now_ms() -> int:
    return int(time.time() * 1000)


def run_daily_metrics(spark: SparkSession, tables_dir: str, out_dir: str, files_per_day: int = 16) -> dict[str, str]:
    """The flagship run: quarantine, metrics keyed by row key, grown registry and dictionary.

    The kept reports are decoded once (only the fields the outputs need),
    persisted for the three outputs and released at the end. A day's metric rows
    are written by up to ``files_per_day`` tasks.
    """
    paths = {name: os.path.join(out_dir, name) for name in
             ("quarantine", "daily_metrics", "user_registry", "package_dict")}
    raw = read_table(spark, tables_dir, "report_messages")
    reports.write_quarantine(reports.quarantine(raw), paths["quarantine"])
    kept = usage.kept_reports(raw, extra={"clientId": "client_id", "appName": "app_name",
                                          "deviceType": "device_type"}, arrays=["starts"])
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        registry = read_table(spark, tables_dir, "user_registry")
        metrics = usage.daily_metrics(kept, registry).select(*usage.METRIC_COLUMNS)
        part = F.pmod(F.xxhash64("row_key"), F.lit(files_per_day))
        (metrics.withColumn("row_key", usage.metric_row_key(metrics)).repartition("day", part)
         .write.mode("overwrite").partitionBy("day").parquet(paths["daily_metrics"]))
        carry = ("client_id",)
        users = usage.user_firsts(usage.day_firsts(usage.hour_firsts(kept, carry), carry), carry)
        added = usage.registry_additions(users, registry)
        registry.select(*added.columns).unionByName(added).write.mode("overwrite").parquet(paths["user_registry"])
        packages = read_table(spark, tables_dir, "package_dict")
        grown = packages.select("pkg_id", "app_name", "app_platform", "product_key") \
            .unionByName(usage.package_additions(kept, packages))
        grown.write.mode("overwrite").parquet(paths["package_dict"])
    finally:
        kept.unpersist()
    return paths


def append_metric_cells(spark: SparkSession, tables_dir: str, store_dir: str, write_ms: int | None = None) -> str:
    """Bulk-write the flagship's metric rows as 'd' cells into a store folder (appended)."""
    cells = store.metric_cells(usage.report_daily_metrics(spark, tables_dir), write_ms or _now_ms())
    cells.select(*CELL_COLUMNS).write.mode("append").partitionBy("family").parquet(store_dir)
    return store_dir


def write_counters_back(spark: SparkSession, tables_dir: str, store_dir: str, write_ms: int | None = None) -> str:
    """Append the added counters as new cell versions; the last write wins on read."""
    counters = store.add_metric_counters(spark, tables_dir)
    cells = rows_to_cells(counters, "row_key", "d", "qualifier", "counter", write_ms or _now_ms())
    cells.write.mode("append").partitionBy("family").parquet(store_dir)
    return store_dir


def write_key_stats(spark: SparkSession, tables_dir: str, store_dir: str, write_ms: int | None = None) -> str:
    """Append max, min and mean summary cells (family 's') per key prefix."""
    cells = store.stats_to_cells(store.metric_key_stats(spark, tables_dir), write_ms or _now_ms())
    cells.write.mode("append").partitionBy("family").parquet(store_dir)
    return store_dir


def rewrite_store(spark: SparkSession, tables_dir: str, out_dir: str, row_pattern: str | None = None,
                  cells: list[tuple[str, str]] | None = None) -> str:
    """Write the store without purged rows (key pattern) and/or removed cells to a new folder."""
    table = read_table(spark, tables_dir, "metric_cells")
    if row_pattern:
        table = delete_rows(table, pattern=row_pattern)
    if cells:
        table = delete_cells(table, cells)
    table.write.mode("overwrite").partitionBy("family").parquet(out_dir)
    return out_dir


def write_new_device_report(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the new-device report to a table folder."""
    devices.new_device_report(spark, tables_dir).write.mode("overwrite").parquet(out_dir)
    return out_dir


def direction_ensemble_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision and recall of the ensemble's held-out votes."""
    from usagekit.operators.ml import class_precision_recall
    votes = models.direction_ensemble(spark, tables_dir)
    truth = votes.withColumn("truth", F.when(F.col("label") == 1, 1).otherwise(-1))
    return class_precision_recall(truth, "truth", "vote")


def write_keyed(df: DataFrame, key: str, path: str) -> str:
    """Write a table laid out by key: hash-partitioned on it and sorted within each file."""
    df.repartition(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return path


def write_registry_update(spark: SparkSession, tables_dir: str, path: str) -> str:
    """The grown user registry as a keyed table (by row_key) in a new folder."""
    return write_keyed(usage.user_registry_update(spark, tables_dir), "row_key", path)


def write_dictionary_update(spark: SparkSession, tables_dir: str, path: str) -> str:
    """The grown package dictionary as a keyed table (by pkg_id) in a new folder."""
    return write_keyed(usage.package_dictionary_update(spark, tables_dir), "pkg_id", path)


def write_metric_messages(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          servers: str | None = None, topic: str | None = None) -> None:
    """Send the flagship's rows as keyed JSON messages to a topic, or as JSON lines to a folder."""
    from usagekit.sources.messages import write_messages
    write_messages(store.metrics_to_messages(spark, tables_dir), servers, topic, folder)
