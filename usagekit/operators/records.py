"""Decoding landed topic records.

Records are (topic_partition, msg_offset, arrival_ts, value); two rows with the
same position are copies of one delivery, so every job deduplicates on the
position. Payloads are decoded with a declared schema. Only text that is one
JSON object and nothing else counts as an object; a nested array or element of
an unexpected type becomes null without harming the rest of its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagekit.functions.columns import col_of
from usagekit.schemas import report_schema

POSITION = ["topic_partition", "msg_offset"]
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end"

# Parts of a JSON text as regular expressions. Arrays are matched up to four levels deep.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_ARRAY = rf'\[(?:[^"\[\]]|{_STRING})*+\]'
for _ in range(3):
    _ARRAY = rf'\[(?:[^"\[\]]|{_STRING}|{_ARRAY})*+\]'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[\s,}])"
# Each match goes on where the last one ended, so a number is never looked for inside a text or an array.
_NEXT_NUMBER = rf'\G((?:[^"\[0-9-]|{_STRING}|{_ARRAY})*+)({_NUMBER})'
# Numbers that the JSON reader would write differently: 7.10, 1e3, -0 and those beyond 64 bits.
_REWRITTEN_NUMBER = r":\s*+(?:-0|-?+[0-9]++(?:[.eE]|(?<=[0-9]{19})))"


def exact_numbers(text: str | Column) -> Column:
    """A JSON object whose bare numbers are quoted, arrays excepted, if decoding could change the text of any."""
    text = col_of(text)
    return F.when(text.rlike(_REWRITTEN_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)


def decode_json(column: str | Column, schema: T.StructType) -> Column:
    """Decode a JSON text column into an array: the payload, then an end mark.

    The JSON reader stops after the first value and ignores what follows. Read
    as the first element of a list whose last element is the mark, the text
    has to be a single value, else the mark is missing or out of place. Elements
    of nested arrays stay JSON text; :func:`decode_array` reads them. Numbers
    become their text as sent.
    """
    arrays = [f.name for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    fields = [T.StructField(f.name, T.ArrayType(T.StringType()) if f.name in arrays else T.StringType()) for f in schema.fields]
    text = col_of(column)
    if arrays:
        # An element that is a text holding an object must not pass for an object.
        # The plain searches spare most payloads the pattern.
        suspect = F.contains(text, F.lit('"{')) | F.contains(text, F.lit('" '))
        text = F.when(suspect, F.regexp_replace(text, r'([\[,]\s*")(?=\s*\{)', "$1-")).otherwise(text)
    element = T.StructType([*fields, T.StructField(_END, T.StringType())])
    listed = F.concat(F.lit("["), exact_numbers(text), F.lit(f',{{"{_END}":"1"}}]'))
    return F.from_json(listed, T.ArrayType(element), _JSON_OPTIONS)


def payload(decoded: str | Column) -> Column:
    """The decoded object, or null."""
    return F.get(col_of(decoded), F.lit(0))


def is_object(decoded: str | Column) -> Column:
    """True when the decoded text was one JSON object and nothing else."""
    d = col_of(decoded)
    return d.isNotNull() & (F.size(d) == 2) & payload(d).isNotNull() & F.get(d, F.lit(1))[_END].isNotNull()


def decode_array(elements: Column, dtype: T.ArrayType) -> Column:
    """Decode the elements of an array, each on its own; null when there is no array."""
    return F.transform(elements, lambda e: F.from_json(e, dtype.elementType, _JSON_OPTIONS))


def parse_records(df: DataFrame, schema: T.StructType, value: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` into top-level columns plus ``is_object``.

    ``keep`` lists the input columns carried along (the record position by
    default). Only the fields in ``schema`` are materialised, so a narrow
    schema keeps the decode and every later shuffle narrow.
    """
    keep = POSITION if keep is None else keep
    # The decode sits in a one-element generator: filters on decoded fields
    # stay above it instead of being pushed below with the decode inlined
    # into every predicate, so each payload is parsed exactly once.
    parsed = df.select(*keep, F.explode(F.array(decode_json(value, schema))).alias("_p"))
    fields = []
    for f in schema.fields:
        text = payload("_p")[f.name]
        fields.append((decode_array(text, f.dataType) if isinstance(f.dataType, T.ArrayType) else text).alias(f.name))
    return parsed.select(*keep, *fields, is_object("_p").alias("is_object"))


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per record position; copies of a delivery collapse to one row.

    Rows at one position are exact copies, so a plain ``distinct`` over the
    (already narrowed) columns is enough; it runs as a hash aggregate with a
    map-side combine instead of a sort-based first-value aggregate.
    """
    return df.distinct()


def report_records(raw: DataFrame, strings: list[str], arrays: list[str] | None = None,
                   keep: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Report records decoded to the named fields, non-objects removed, copies collapsed."""
    keep = POSITION + ["arrival_ts"] if keep is None else keep
    parsed = parse_records(raw, report_schema(strings, arrays or []), keep=keep)
    objects = parsed.where("is_object").drop("is_object")
    return distinct_positions(objects) if distinct else objects


def explode_nested(df: DataFrame, array: str, keep: list[str]) -> DataFrame:
    """One row per element of a nested array, with its 0-based ``pos``."""
    return df.select(*keep, F.posexplode(array).alias("pos", "_e")).select(*keep, "pos", "_e.*")


def quarantine_records(df: DataFrame, schema: T.StructType, required: list[str], value: str = "value",
                       keep: list[str] | None = None) -> DataFrame:
    """Decode records and name the first reason each is rejected (null for valid rows).

    Reasons: 'null_value', 'not_json', then 'missing:<field>' for the first
    required field that is absent or null. Valid and rejected rows together
    are exactly the input rows, so callers split them with one filter.
    """
    keep = POSITION if keep is None else keep
    parsed = parse_records(df, schema, value=value, keep=[*keep, value])
    reason = F.when(F.col(value).isNull(), F.lit("null_value")).when(~F.col("is_object"), F.lit("not_json"))
    for field in required:
        reason = reason.when(F.col(field).isNull(), F.lit(f"missing:{field}"))
    return parsed.withColumn("reason", reason).drop("is_object")
