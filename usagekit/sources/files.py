"""Text, delimited and LIBSVM files; catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of a file or folder."""
    return spark.read.text(path)


def stream_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, partitions: str = "") -> DataFrame:
    """Stream the lines of files arriving in a folder, at most ``max_files_per_trigger`` files in a micro-batch.

    ``partitions`` declares columns taken from ``name=value`` folder names.
    """
    reader = spark.readStream.format("text").schema(", ".join(filter(None, ["value STRING", partitions])))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def delimited_line(columns: list[str | Column], sep: str = "\t") -> Column:
    """Columns joined into one text line; a null field is written as an empty field."""
    return F.concat_ws(sep, *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
                              for c in columns])


def write_text(df: DataFrame, path: str, columns: list[str], sep: str = "\t", single_file: bool = False,
               mode: str = "overwrite") -> None:
    """Write delimited lines; ``single_file`` merges to one file (only for small outputs)."""
    lines = df.select(delimited_line(columns, sep).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def append_text(df: DataFrame, path: str, columns: list[str], sep: str = "\t") -> None:
    """Add lines to an existing text dataset (new files in the same folder)."""
    write_text(df, path, columns, sep, mode="append")


def parse_delimited(df: DataFrame, column: str, sep: str, schema: T.StructType) -> DataFrame:
    """Split a text column by a regex separator into typed columns (null where a field does not parse)."""
    parts = F.split(F.col(column), sep)
    return df.select(*[parts[i].try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


# Characters that would end a field or a line, and the letters that stand for them after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\\": "s"}
NULL_FIELD = "\\N"


def write_fields(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write tab-separated lines from which :func:`read_fields` gets back every text, and nulls apart from empty ones."""

    def field(name: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\s"))
        for plain, letter in ESCAPES.items():
            if plain != "\\":
                text = F.replace(text, F.lit(plain), F.lit(f"\\{letter}"))
        return F.coalesce(text, F.lit(NULL_FIELD))

    df.select(F.concat_ws("\t", *map(field, columns)).alias("value")).write.mode("overwrite").text(path)


def read_fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read lines written by :func:`write_fields`; a text that doesn't fit its column's type is null."""
    fields = F.split("value", "\t", -1)

    def column(k: int, field: T.StructField) -> Column:
        text = fields[k]
        for plain, letter in ESCAPES.items():   # the backslash itself comes last
            text = F.replace(text, F.lit(f"\\{letter}"), F.lit(plain))
        return F.when(fields[k] != NULL_FIELD, text).try_cast(field.dataType).alias(field.name)

    return read_text(spark, path).select(*(column(k, f) for k, f in enumerate(schema.fields)))


def load_fields_table(spark: SparkSession, path: str, table: str, schema: T.StructType, keys: list[str], buckets: int = 32) -> DataFrame:
    """Load such lines into a catalog table bucketed and sorted by ``keys``, which is created if missing.

    What the table held before is replaced. Tables with the same keys and
    number of buckets join on them without a shuffle.
    """
    rows = read_fields(spark, path, schema)
    if spark.catalog.tableExists(table):
        rows.write.insertInto(table, overwrite=True)
    else:
        rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
    return spark.table(table)


def load_delimited_table(spark: SparkSession, path: str, table: str, schema: T.StructType,
                         sep: str = "\t") -> DataFrame:
    """Create a catalog table from tab-delimited files if it does not exist, then read it."""
    if not spark.catalog.tableExists(table):
        spark.read.schema(schema).option("sep", sep).csv(path).write.saveAsTable(table)
    return spark.table(table)


def read_catalog_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.table(table)
    return df.select(*columns) if columns else df
