"""Late-data handling: arrival gaps and the water feeds they route to.

Lateness is measured against the reading that arrived just before, not
against a watermark: ``gap`` = previous arrival's event time minus this
row's event time, in seconds.  The marker moves on every row, including
rows that are then rejected, so every reading takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import seconds_to_ms
from meterline.operators.arrival import BLOCK, DEFAULT_BLOCK_BITS, with_previous, with_running_max_before
from meterline.schema import (
    ADMIT_MAX_GAP_S,
    SECONDS_PER_DAY,
    TEN_DAY_MIN_GAP_S,
    TIME_BUCKET_DIVISOR,
    TWO_DAY_GAP_S,
)


def arrival_gaps(
    readings: DataFrame,
    block_bits: int = DEFAULT_BLOCK_BITS,
    stored: DataFrame | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Add ``gap`` (seconds) to distinct readings; null on a home's first row.

    ``stored``, when given, is the same readings before copies were removed;
    the block summary is then computed from it directly.
    """
    summary = None if stored is None else stored.select("home_id", "seq", "timeday")
    prev = with_previous(
        readings, "timeday", "_prev_timeday", block_bits=block_bits, summary_source=summary, keep_block=keep_block
    )
    return prev.withColumn("gap", F.col("_prev_timeday") - F.col("timeday")).drop("_prev_timeday")


def admitted(gap: str | Column = "gap") -> Column:
    """Admitted to the water series: at most two days behind (null: never)."""
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.coalesce(g <= ADMIT_MAX_GAP_S, F.lit(False))


def two_days_late(gap: str | Column = "gap") -> Column:
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.coalesce(g == TWO_DAY_GAP_S, F.lit(False))


def ten_days_late(gap: str | Column = "gap") -> Column:
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.coalesce(g >= TEN_DAY_MIN_GAP_S, F.lit(False))


def over_two_under_seven(gap: str | Column = "gap") -> Column:
    """Too late for the water series, too early for the ten-day feed."""
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.coalesce((g > ADMIT_MAX_GAP_S) & (g < TEN_DAY_MIN_GAP_S), F.lit(False))


def water_points(gapped: DataFrame, predicate: Column) -> DataFrame:
    """``(home_id, seq, timestamp ms, value)`` of the rows a predicate keeps."""
    return gapped.filter(predicate).select(
        "home_id",
        "seq",
        seconds_to_ms("timeday").alias("timestamp"),
        F.coalesce(F.col("w1"), F.lit(0.0)).alias("value"),
    )


def watermark_kept(gapped: DataFrame, delay_s: int = SECONDS_PER_DAY, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Admitted rows that a per-home event-time watermark would still accept.

    Within a home in arrival order, ``hi`` is the largest event time among the
    earlier admitted rows.  A row is dropped once the end of its UTC day is at
    or before ``hi - delay_s``: its day has already been closed and emitted.
    """
    keep = ["home_id", "seq", "timeday", "w1"] + [c for c in gapped.columns if c == BLOCK]
    adm = gapped.filter(admitted()).select(*keep)
    with_hi = with_running_max_before(adm, "timeday", "_hi", block_bits=block_bits)
    day_end = (F.floor(F.col("timeday") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    dropped = F.col("_hi").isNotNull() & (day_end <= F.col("_hi") - delay_s)
    return with_hi.filter(~dropped).drop("_hi")


def time_buckets(readings: DataFrame) -> DataFrame:
    """Rows per home and coarse 1,000-day key (``timeday // 86,400,000``)."""
    return (
        readings.groupBy("home_id", F.floor(F.col("timeday") / TIME_BUCKET_DIVISOR).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
