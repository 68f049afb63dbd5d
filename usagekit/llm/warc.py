"""WARC archives: writing page records and reading them back by verified record boundaries.

An archive is split into byte ranges, so no task can tell at first whether the
text ``WARC/1.1`` starts a record or lies inside a payload. Each task reports
every candidate with the place where its chain of lengths leaves the range.
Pointer jumping from the start of each file then finds the one true entry of
each range, and only records on that chain are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm.storage import saved, ship_package, work_path
from usagekit.sources.tables import read_table

RANGE_BYTES = 8 << 20     # of an archive, for one task at a time
HEADER_BYTES = 64 << 10   # read at first for a header; longer ones are read on
BLANK = b"\r\n\r\n"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n")
ID_PREFIX = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits become four of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in the folder ``path``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    smallest page_id is stored; the others become revisit records that name it
    and have no body. Rows that repeat the smallest id are stored too, and so
    are rows without an id. A null html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    ids = rows.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes)).select("digest", "page_id")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    # Written first, so that Spark knows its size when it plans the join with the payloads.
    revisits = saved(ids.join(firsts.drop("last"), "digest").where("page_id > first").distinct(), "revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    again = F.col("first").isNotNull()
    head = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
            F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
            F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),  # absent if null
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
            F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html")),
            F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), F.col("first"), F.lit(">")),
            F.lit("Content-Type: text/html; charset=utf-8"),
            F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(F.octet_length("html")))]
    record = F.concat(F.concat_ws("\r\n", *head), F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("html")))
    # The line end of the text writer is the end of a record.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _open(path: str):
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)


def _read_on(file, data: bytes, at: int) -> bytes:
    """``data`` and what follows it in ``file``, until the header at ``at`` is whole or the file ends."""
    step = HEADER_BYTES
    while data.find(BLANK, at) < 0 and (more := file.read(step)):
        data += more
        step = len(data)
    return data


def _chain(data: bytes, ats: list[int]) -> Iterator[tuple[int, int | None]]:
    """Each possible record, last first, with the place where the next one would start (null: not a record).

    No line end that closes a header or a length reaches into the next
    candidate, so each stretch is searched once.
    """
    end, length, stop = -1, None, len(data)
    for at in reversed(ats):
        own = data.find(BLANK, at, stop)
        if own >= 0:
            end, length = own, LENGTH.search(data, at, own + 2)
        else:
            length = LENGTH.search(data, at, stop) or length
        yield at, end + 4 + int(length[1]) + 4 if end >= 0 and length else None
        stop = at


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each possible record of a range, where its chain leaves the range (null: it breaks off)."""
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                file.seek(row["start"])
                size, leaves = row["end"] - row["start"], {}
                data = file.read(size + HEADER_BYTES)
                starts = [m.start() for m in MAGIC.finditer(data, 0, size + 16) if m.start() < size]
                if starts:
                    data = _read_on(file, data, starts[-1])
            for at, following in _chain(data, starts):
                leaves[at] = leaves.get(following) if following is not None and following < size else following
            ats = sorted(leaves)
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([row["path"]] * len(ats), pa.string()),
                "at": pa.array([row["start"] + a for a in ats], pa.int64()),
                "to": pa.array([None if leaves[a] is None else row["start"] + leaves[a] for a in ats], pa.int64())})


def record_entries(ranges: DataFrame) -> DataFrame:
    """First true record of each byte range (path, start, end) that has one, as (path, at).

    Each round doubles the length of the jumps, so a file of n ranges takes
    about log2(n) rounds.
    """
    jumps = saved(ranges.mapInArrow(_candidates, "path string, at bigint, to bigint").where("to is not null"), "jumps")
    reached = jumps.where("at = 0").select("path", "at").union(
        ranges.where("start = 0").select("path", F.lit(0).cast("long").alias("at"))).distinct()
    count = reached.count()
    while True:
        onward = reached.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))
        reached = saved(reached.union(onward).distinct(), "reached")
        if (now := reached.count()) == count:
            return reached
        count = now
        further = jumps.select("path", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = saved(jumps.join(further, ["path", "to"], "left")
                      .select("path", "at", F.coalesce("beyond", "to").alias("to")), "jumps")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records from an entry up to the end of its range."""
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                at, out, size = row["at"], [], 0
                while at < row["end"]:
                    file.seek(at)
                    data = _read_on(file, file.read(HEADER_BYTES), 0)
                    body = data.find(BLANK) + 4
                    if body < 4 or not MAGIC.match(data) or not (length := LENGTH.search(data, 0, body - 2)):
                        break
                    end = body + int(length[1])
                    payload = data[body:end] + (file.read(end - len(data)) if end > len(data) else b"")
                    if len(payload) < end - body:
                        break
                    lines = data[:body - 4].decode("utf-8", "replace").split("\r\n")[1:]
                    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                    out.append({"path": row["path"], "at": at, "headers": list(head.items()), "payload": payload})
                    size += len(payload)
                    at += end + 4
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(out, RECORDS)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, RECORDS)


RECORDS = pa.schema([("path", pa.string()), ("at", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
                     ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the uncompressed archives in ``path``: path, at (byte offset), headers (lower-case names), payload.

    A record with a damaged header or a cut body ends its file, because nothing
    behind it can be verified. The files must lie in a store that Arrow opens
    (local, HDFS, S3, GCS).
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = saved(files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"),
                                "length")
                   .select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")), "ranges")
    tasks = max(1, ranges.count())
    spread = ranges.repartition(min(tasks, 10_000), "path", "start")
    entries = record_entries(spread)
    # The first entry of a range leads through the rest of it.
    at_range = (entries.withColumn("start", F.floor(F.col("at") / range_bytes) * range_bytes)
                .groupBy("path", "start").agg(F.min("at").alias("at")))
    work = ranges.join(at_range, ["path", "start"]).repartition(min(tasks, 10_000), "path", "start")
    return work.mapInArrow(_records, "path string, at bigint, headers map<string,string>, payload binary")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds.

    One row per page; revisits report length and digest of the full payload
    they refer to.
    """
    path = work_path(spark, "archives")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    head = F.col("headers")
    again = head["warc-type"] == "revisit"
    number = lambda name: F.regexp_extract(head[name], r"(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("warc-record-id").alias("page_id"),
        F.when(again, head["warc-payload-length"].cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(again, F.substring_index(head["warc-payload-digest"], ":", -1)).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        head["warc-type"].alias("record_type"), number("warc-refers-to").alias("refers_to"))
