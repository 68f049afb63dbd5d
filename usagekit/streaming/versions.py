"""Tables that a stream keeps current, switched from one version to the next in one step.

A batch adds parts: Parquet folders that never change once they are written. A
log entry then names the parts that make up every table and appears under its
final name at once, so readers see all tables as of the same batch, and a batch
that failed halfway leaves nothing that they can see. Parts are merged as they
add up: several small ones into a larger one, several of those into one larger
still, so that a row is rewritten only a few times however long the stream runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Table:
    """``merged`` turns the rows of several parts into those that readers get; merging part by part gives the same."""

    schema: T.StructType
    merged: Callable[[DataFrame], DataFrame]


class VersionedTables:
    """The tables of one folder. One stream writes them; any number of jobs may read."""

    def __init__(self, folder: str, tables: dict[str, Table], parts_merged: int = 8):
        self.folder, self.tables, self.parts_merged = folder.rstrip("/"), tables, parts_merged

    # ------------------------------------------------------------ log

    def _place(self, spark: SparkSession, name: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(spark._jsc.hadoopConfiguration())

    def current(self, spark: SparkSession) -> dict:
        """The newest log entry: its ``version``, the last ``batch`` in it and the parts of each table."""
        path, files = self._place(spark, "log")
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        entries = [name for name in names if name.endswith(".json") and not name.startswith(".")]
        if not entries:
            return {"version": 0, "batch": -1, "tables": {}}
        path, files = self._place(spark, f"log/{max(entries)}")
        stream = files.open(path)
        try:
            return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, spark: SparkSession, entry: dict) -> None:
        final, files = self._place(spark, f"log/{entry['version']:012d}.json")
        draft, _ = self._place(spark, f"log/.{uuid.uuid4().hex}")
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        if not files.rename(draft, final):
            raise RuntimeError(f"another writer has added version {entry['version']} to {self.folder}")

    # ------------------------------------------------------------ parts

    def _write(self, name: str, rows: DataFrame, level: int) -> dict:
        part = {"path": f"{name}/{uuid.uuid4().hex}", "level": level}
        rows.select(*self.tables[name].schema.names).write.parquet(f"{self.folder}/{part['path']}")
        return part

    def _side_by_side(self, spark: SparkSession, work: Callable, names: dict) -> dict:
        """``work`` for each table; the Spark jobs of small batches would leave most cores idle one after another."""
        with ThreadPoolExecutor(max(1, len(names))) as pool:
            return dict(zip(names, pool.map(inheritable_thread_target(spark)(work), names)))

    def _rows(self, spark: SparkSession, name: str, parts: list[dict]) -> DataFrame:
        schema = self.tables[name].schema
        if not parts:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self.folder}/{part['path']}" for part in parts))

    def rows(self, spark: SparkSession, name: str) -> DataFrame:
        """A table's rows as they were written, before merging."""
        return self._rows(spark, name, self.current(spark)["tables"].get(name, []))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A table as of the newest version."""
        return self.tables[name].merged(self.rows(spark, name))

    # ------------------------------------------------------------ writing

    def holds(self, spark: SparkSession, batch: int) -> bool:
        return self.current(spark)["batch"] >= batch

    def extend(self, spark: SparkSession, batch: int, rows: dict[str, DataFrame]) -> None:
        """Add a batch's rows to all tables in one step; a batch that is already there adds nothing."""
        now = self.current(spark)
        if now["batch"] >= batch:
            return
        parts = self._side_by_side(spark, lambda name: self._write(name, rows[name], 0), rows)
        added = {name: [*now["tables"].get(name, []), part] for name, part in parts.items()}
        self._commit(spark, {"version": now["version"] + 1, "batch": batch, "tables": now["tables"] | added})
        self.merge(spark)

    def replace(self, spark: SparkSession, batch: int, rows: dict[str, DataFrame]) -> None:
        """Put ``rows`` in place of all that the tables hold, unless they are from this batch or a later one."""
        now = self.current(spark)
        if now["batch"] < batch:
            parts = self._side_by_side(spark, lambda name: [self._write(name, rows[name], 0)], rows)
            self._commit(spark, {"version": now["version"] + 1, "batch": batch, "tables": now["tables"] | parts})

    def merge(self, spark: SparkSession) -> None:
        """Replace parts of one size by a larger one wherever ``parts_merged`` of them have come together.

        The files of replaced parts stay, because readers of the older version
        may still need them; :meth:`unused` lists them.
        """
        now = self.current(spark)

        def merged(name: str) -> list[dict]:
            parts, level = now["tables"][name], 0
            while len(small := [part for part in parts if part["level"] == level]) >= self.parts_merged:
                large = self._write(name, self.tables[name].merged(self._rows(spark, name, small)), level + 1)
                parts = [part for part in parts if part not in small] + [large]
                level += 1
            return parts

        tables = self._side_by_side(spark, merged, now["tables"])
        if tables != now["tables"]:
            self._commit(spark, now | {"version": now["version"] + 1, "tables": tables})

    def unused(self, spark: SparkSession) -> list[str]:
        """Part folders that the newest version doesn't name: replaced by larger ones, or left by a failed batch."""
        used = {part["path"] for parts in self.current(spark)["tables"].values() for part in parts}
        found = []
        for name in self.tables:
            path, files = self._place(spark, name)
            if files.exists(path):
                found += [f"{name}/{f.getPath().getName()}" for f in files.listStatus(path)]
        return [f"{self.folder}/{path}" for path in found if path not in used]
