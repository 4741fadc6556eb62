"""Raw sensor series over full readings, one job per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.series import raw_series
from meterline.sources.readings import all_reading_columns, full_readings
from meterline.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str, sensor: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings")
    cols = ["home_id", "seq", "timeday", "th1"] + ([sensor] if sensor != "th1" else [])
    return raw_series(full_readings(readings.select(*cols)), sensor)


def raw_th1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "th1")


def raw_th2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "th2")


def raw_hvac1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "hvac1")


def raw_hvac2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "hvac2")


def raw_miac1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "miac1")


def raw_miac2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "miac2")


def raw_etot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "etot")


def raw_mov1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "mov1")


def raw_wtot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "wtot")


def filter_full_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_readings(all_reading_columns(read_table(spark, tables_dir, "readings")))


# The results of the jobs above stated in SQL (DuckDB, over a ``readings`` view); the tests compare them.

# Distinct full readings with nulls read as 0.
FULL_READINGS_SQL = """
SELECT home_id, seq, timeday, timezone('UTC', ts) AS ts,
       coalesce(th1, 0) AS th1, coalesce(th2, 0) AS th2,
       coalesce(hvac1, 0) AS hvac1, coalesce(hvac2, 0) AS hvac2,
       coalesce(miac1, 0) AS miac1, coalesce(miac2, 0) AS miac2,
       coalesce(etot, 0) AS etot, coalesce(mov1, 0) AS mov1,
       coalesce(w1, 0) AS w1, coalesce(wtot, 0) AS wtot
FROM (SELECT DISTINCT ON (home_id, seq) * FROM readings)
WHERE coalesce(th1, 0) > 0
"""


def _raw_sql(sensor: str) -> str:
    return (
        f"SELECT home_id, seq, timeday * 1000 AS timestamp, CAST({sensor} AS DOUBLE) AS value "
        f"FROM ({FULL_READINGS_SQL})"
    )


RAW_TH1_SQL = _raw_sql("th1")
RAW_TH2_SQL = _raw_sql("th2")
RAW_HVAC1_SQL = _raw_sql("hvac1")
RAW_HVAC2_SQL = _raw_sql("hvac2")
RAW_MIAC1_SQL = _raw_sql("miac1")
RAW_MIAC2_SQL = _raw_sql("miac2")
RAW_ETOT_SQL = _raw_sql("etot")
RAW_MOV1_SQL = _raw_sql("mov1")
RAW_WTOT_SQL = _raw_sql("wtot")
