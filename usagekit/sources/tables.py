"""Reading the landed tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))
