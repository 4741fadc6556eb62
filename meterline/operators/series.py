"""Raw time series: one ``(timestamp ms, value)`` row per reading and metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import seconds_to_ms

# Raw series taken from full readings; w1 comes from admitted rows instead.
FULL_READING_SERIES = ["th1", "th2", "hvac1", "hvac2", "miac1", "miac2", "etot", "mov1", "wtot"]


def raw_series(full: DataFrame, sensor: str) -> DataFrame:
    """``(home_id, seq, timestamp, value)`` of one sensor over full readings."""
    return full.select(
        "home_id",
        "seq",
        seconds_to_ms("timeday").alias("timestamp"),
        F.col(sensor).cast("double").alias("value"),
    )
