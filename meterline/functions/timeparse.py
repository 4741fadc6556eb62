"""Wall-clock text to epoch seconds.

Event logs write times as ``year-month-day hour:minute:second`` in the home's
local wall clock, with month and day possibly lacking a leading zero.  The
conversion is pure arithmetic on the extracted fields, so it does not depend
on the session time zone and never throws on bad text: invalid text gives
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.columns import col_or
from meterline.schema import SECONDS_PER_DAY

# year-month-day hour:minute:second; month and day may have one digit.
WALL_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})$"


def wall_time_to_utc_seconds(text: str | Column) -> Column:
    """Epoch seconds of the text read as a UTC date-time, or null if invalid.

    One pattern check, one split into six fields, and a calendar check
    that yields null (never an error) for dates such as February 30.
    """
    t = col_or(text)
    parts = F.split(t, "[- :]")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    midnight = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0))
    hh, mm, ss = part(4), part(5), part(6)
    valid = t.rlike(WALL_TIME_PATTERN) & midnight.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    secs = F.unix_date(F.to_date(midnight)).cast("long") * SECONDS_PER_DAY + hh * 3600 + mm * 60 + ss
    return F.when(valid, secs)


def local_wall_time_to_epoch(text: str | Column, utc_offset_s: str | Column) -> Column:
    """Epoch seconds of a wall-clock time at a fixed offset from UTC."""
    return wall_time_to_utc_seconds(text) - col_or(utc_offset_s).cast("long")
