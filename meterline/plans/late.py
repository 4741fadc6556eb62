"""Arrival-gap jobs: the gap itself, the water feeds and the 1,000-day key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.lateness import (
    admitted,
    arrival_gaps,
    ten_days_late,
    time_buckets,
    two_days_late,
    water_points,
)
from meterline.sources.readings import distinct_readings
from meterline.sources.tables import read_table

GAP_INPUT = ["home_id", "seq", "timeday", "w1"]


def _gapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings").select(*GAP_INPUT)
    return arrival_gaps(distinct_readings(readings), stored=readings)


def late_arrival_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gapped(spark, tables_dir).select("home_id", "seq", "timeday", "gap")


def late_admit_w1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water_points(_gapped(spark, tables_dir), admitted())


def late_two_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water_points(_gapped(spark, tables_dir), two_days_late())


def late_ten_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water_points(_gapped(spark, tables_dir), ten_days_late())


def raw_w1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw water series: every admitted row, two-day-late ones included."""
    return water_points(_gapped(spark, tables_dir), admitted())


def key_time_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings").select("home_id", "seq", "timeday")
    return time_buckets(distinct_readings(readings))


# The results of the jobs above stated in SQL (DuckDB, over a ``readings`` view); the tests compare them.

# Distinct readings with their arrival gap in seconds.
GAPS_SQL = """
SELECT home_id, seq, timeday, w1,
       lag(timeday) OVER (PARTITION BY home_id ORDER BY seq) - timeday AS gap
FROM (SELECT DISTINCT ON (home_id, seq) home_id, seq, timeday, w1 FROM readings)
"""


def _water_points_sql(predicate: str) -> str:
    return (
        "SELECT home_id, seq, timeday * 1000 AS timestamp, CAST(coalesce(w1, 0) AS DOUBLE) AS value "
        f"FROM ({GAPS_SQL}) WHERE {predicate}"
    )


LATE_ARRIVAL_GAP_SQL = f"SELECT home_id, seq, timeday, gap FROM ({GAPS_SQL})"
LATE_ADMIT_W1_SQL = _water_points_sql("gap <= 172800")
LATE_TWO_DAYS_SQL = _water_points_sql("gap = 172800")
LATE_TEN_DAYS_SQL = _water_points_sql("gap >= 604800")
RAW_W1_SQL = LATE_ADMIT_W1_SQL
KEY_TIME_BUCKET_SQL = """
SELECT home_id, CAST(floor(timeday / 86400000) AS BIGINT) AS bucket, count(*) AS n_rows
FROM (SELECT DISTINCT ON (home_id, seq) home_id, seq, timeday FROM readings)
GROUP BY 1, 2
"""
