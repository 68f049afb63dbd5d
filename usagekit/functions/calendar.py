"""Calendar, time-key, period-shift and duration columns (built-in expressions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagekit.functions.columns import col_of, date_text, hour_text, pad2


def calendar_fields(ts: str | Column) -> dict[str, Column]:
    """Year, quarter, zero-padded month/day/hour and the ISO-8601 week with its week-year."""
    t = col_of(ts)
    # The ISO week-year is the year of the Thursday of the same ISO week.
    thursday = F.date_add(F.to_date(t), 3 - ((F.dayofweek(t) + 5) % 7))
    return {
        "year": F.year(t),
        "quarter": F.quarter(t),
        "month": pad2(F.month(t)),
        "day": pad2(F.dayofmonth(t)),
        "hour": hour_text(t),
        "iso_week": F.lpad(F.weekofyear(t).cast("string"), 2, "0"),
        "iso_year": F.year(thursday),
    }


def time_keys(ts: str | Column) -> dict[str, Column]:
    """Day and the project's key formats yyyyMMdd, yyyy-MM-dd_HH and yyyyMMddHHmm."""
    t = col_of(ts)
    return {
        "day": F.to_date(t),
        "day_key": date_text(t, "yyyyMMdd"),
        "hour_key": F.concat(date_text(t), F.lit("_"), hour_text(t)),
        "minute_key": F.concat(date_text(t, "yyyyMMdd"), hour_text(t), pad2(F.minute(t))),
    }


def shifted_periods(ts: str | Column) -> dict[str, Column]:
    """Last hour, day, week and calendar month (month ends clamp), and the previous date."""
    t = col_of(ts)
    last_day = F.timestamp_add("DAY", F.lit(-1), t)
    return {
        "last_hour": F.timestamp_add("HOUR", F.lit(-1), t),
        "last_day": last_day,
        "last_week": F.timestamp_add("DAY", F.lit(-7), t),
        "last_month": F.timestamp_add("MONTH", F.lit(-1), t),
        "prev_date": F.to_date(last_day),
    }


def durations(enter_ms: str | Column, exit_ms: str | Column) -> dict[str, Column]:
    """Elapsed ms and whole seconds (null for a missing or negative start) and the strict order flag."""
    a, b = col_of(enter_ms), col_of(exit_ms)
    valid = a.isNotNull() & b.isNotNull() & (a >= 0)
    ms = F.when(valid, b - a)
    return {
        "duration_ms": ms,
        "duration_s": F.when(valid, (ms / 1000).cast("bigint")),
        "exit_after_enter": F.when(a.isNotNull() & b.isNotNull(), b > a),
    }
