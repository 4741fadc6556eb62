"""Scalar column expressions over readings and points.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; none of it depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.schema import SECONDS_PER_DAY, SECONDS_TIMESTAMP_LIMIT, SENSOR_TYPES


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(name: str) -> Column:
    """An absent sensor field reads as 0, typed like the field."""
    dtype = SENSOR_TYPES[name]
    return F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name)


def utc_day(timeday: str | Column = "timeday") -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(col_or(timeday) / SECONDS_PER_DAY).cast("int"))


def day_start_s(day: str | Column = "day") -> Column:
    """Epoch seconds of the UTC midnight that starts a date."""
    return F.unix_date(col_or(day)).cast("long") * SECONDS_PER_DAY


def day_end_ms(day: str | Column = "day") -> Column:
    """Epoch milliseconds of the next UTC midnight: where daily points stand."""
    return (day_start_s(day) + SECONDS_PER_DAY) * 1000


def seconds_to_ms(timeday: str | Column = "timeday") -> Column:
    return col_or(timeday).cast("long") * 1000


def point_time_ms(timestamp: str | Column = "timestamp") -> Column:
    """Normalise a stored point time: 10-digit values are seconds."""
    t = col_or(timestamp)
    return F.when(t < SECONDS_TIMESTAMP_LIMIT, t * 1000).otherwise(t)


def utc_date_of_ms(ms: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(col_or(ms) / (SECONDS_PER_DAY * 1000)).cast("int"))


def exact_sum(c: str | Column) -> Column:
    """Sum of a two-decimal double column without floating-point drift.

    Water readings carry two decimals; summing them as decimals makes the
    result independent of row order and partitioning.
    """
    return F.sum(col_or(c).cast("decimal(24,6)")).cast("double")
