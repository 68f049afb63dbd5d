"""Small column builders used across jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NULL_LABEL = "null"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_label(c: str | Column) -> Column:
    """Missing, '' and 'null' all read 'null', so they form one group."""
    c = col_of(c)
    return F.when(c.isNull() | (c == "") | (c == NULL_LABEL), F.lit(NULL_LABEL)).otherwise(c)


def row_key(*parts: str | Column, sep: str = "#") -> Column:
    """Join key parts with a separator; a null part is written 'null'."""
    return F.concat_ws(sep, *[F.coalesce(col_of(p).cast("string"), F.lit(NULL_LABEL)) for p in parts])


_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Parse zone-less time text to a wall-clock timestamp; null when it does not parse.

    The default format is parsed without any time zone: the text must match
    ``yyyy-MM-dd HH:mm:ss`` exactly and name a real date and time, so wall
    clocks inside a daylight-saving gap of the session zone are kept as
    written. Other formats go through ``try_to_timestamp``.
    """
    c = col_of(c)
    if fmt != TIME_FORMAT:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(_TIME_TEXT) & (part(18, 2) < 60), stamp)


def try_long(c: str | Column) -> Column:
    """Text as a 64-bit integer: optional sign and digits only, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


# Text keys of zone-less timestamps are built from their fields: formatting a
# timestamp goes through the session time zone, which would move wall clocks
# that fall in a daylight-saving gap.


def hour_text(ts: str | Column) -> Column:
    """Two-digit hour of a wall-clock timestamp."""
    return pad2(F.hour(col_of(ts)))


def date_text(ts: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    """The calendar date of a wall-clock timestamp, formatted (dates carry no zone)."""
    return F.date_format(F.to_date(col_of(ts)), pattern)


def time_text(ts: str | Column) -> Column:
    """yyyy-MM-dd HH:mm:ss of a wall-clock timestamp."""
    t = col_of(ts)
    return F.concat(date_text(t), F.lit(" "), pad2(F.hour(t)), F.lit(":"), pad2(F.minute(t)), F.lit(":"),
                    pad2(F.second(t)))


def hour_start(ts: str | Column) -> Column:
    """The wall-clock timestamp truncated to the hour."""
    t = col_of(ts)
    return F.try_make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_window(ts: str | Column, as_of, offset_days: int = 0) -> Column:
    """ts in [as_of - offset_days, as_of - offset_days + 1 day): a half-open range on the bare column.

    Keeping the column bare lets Parquet statistics and partition pruning
    apply; the bounds are zone-less literals.
    """
    import datetime as dt
    start = dt.datetime.combine(as_of - dt.timedelta(days=offset_days), dt.time())
    end = start + dt.timedelta(days=1)
    c = col_of(ts)
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def rate_percent(condition: Column, scale: int = 2) -> Column:
    """Aggregate: percentage of rows meeting a condition, rounded half up; null for no rows."""
    hits = F.count_if(condition).cast("decimal(38,0)")
    rows = F.count(F.lit(1)).cast("decimal(38,0)")
    unit = 10 ** scale
    scaled = F.floor((hits * (200 * unit) + rows) / (rows * 2))
    return F.when(rows > 0, (scaled / unit).cast(f"decimal({scale + 3},{scale})"))
