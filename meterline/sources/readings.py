"""Readings: the decoded wide sensor rows of every home.

A reading is identified by ``(home_id, seq)``; stored rows that share that
key are resent copies and count once.  ``seq`` is the sender's sequence
number and gives arrival order within a home.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import zero_if_null
from meterline.schema import READING_COLUMNS, SENSORS


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``(home_id, seq)``, over whatever columns are selected.

    Planned as a hash aggregate with a map-side partial step, so even a
    reading resent very many times collapses before the shuffle.
    """
    return readings.dropDuplicates(["home_id", "seq"])


def filled_readings(readings: DataFrame) -> DataFrame:
    """The same columns, with every absent sensor read as 0."""
    return readings.select(
        *[zero_if_null(c) if c in SENSORS else F.col(c) for c in readings.columns]
    )


def is_full(th1: str | Column = "th1") -> Column:
    """A full reading has its first temperature above zero.

    This predicate stands in for "has every sensor": it removes sparse late
    water rows, and also genuine readings at or below 0 degrees.
    """
    c = F.col(th1) if isinstance(th1, str) else th1
    return F.coalesce(c, F.lit(0)) > 0


def only_full(readings: DataFrame) -> DataFrame:
    """Stored rows of full readings.

    Copies of a reading are equal, so this may come before they are removed;
    the filter then reaches the Parquet scan.
    """
    return readings.filter(F.col("th1") > 0)


def is_sparse() -> Column:
    """A sparse row carries only the water sensor; the others are null."""
    cond = None
    for s in SENSORS:
        if s == "w1":
            continue
        c = F.col(s).isNull()
        cond = c if cond is None else cond & c
    return cond


def full_readings(readings: DataFrame) -> DataFrame:
    """Full readings, copies collapsed and nulls read as 0.

    Works on any column subset that includes ``home_id``, ``seq`` and
    ``th1``, so a job reads only the columns it needs.
    """
    return filled_readings(distinct_readings(only_full(readings)))


def all_reading_columns(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS)
