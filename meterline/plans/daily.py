"""The daily report and its parts.

The flagship report has one row per home and day with fourteen figures:
sensor means and sums, meter maxima, day-over-day meter deltas, water use
from admitted rows, and the energy and water that no known consumer
accounts for.  The physical plan is: one scan of ``readings``; a
map-side-combined de-duplication on ``(home_id, seq)``; the blocked
arrival-order scan for gaps (see ``operators.arrival``); one conditional
aggregate on ``(home_id, day)``; one small per-home window for the deltas.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.arrival import DEFAULT_BLOCK_BITS
from meterline.operators.balance import residual_asof_daily, with_residuals
from meterline.operators.lateness import admitted, arrival_gaps
from meterline.operators.rollup import (
    appliance_running_sum,
    appliance_total,
    appliance_union,
    daily_full_metrics,
    daily_metrics,
    daily_water,
    daily_water_under_watermark,
    with_meter_deltas,
)
from meterline.schema import REPORT_METRICS
from meterline.sources.readings import all_reading_columns, distinct_readings, only_full
from meterline.sources.tables import clustered, read_table

REPORT_COLUMNS = ["home_id", "day", *REPORT_METRICS]

_HERE = os.path.dirname(__file__)

# The report stated in DuckDB SQL over a ``readings`` view.
DAILY_REPORT_SQL = open(os.path.join(_HERE, "daily_report.sql")).read()


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_reading_columns(read_table(spark, tables_dir, "readings"))


def gapped_readings(readings: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS, keep_block: bool = False) -> DataFrame:
    """Distinct readings with their arrival gap."""
    return arrival_gaps(distinct_readings(readings), block_bits=block_bits, stored=readings, keep_block=keep_block)


def daily_report(readings: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """All fourteen daily figures per home and day (see module doc)."""
    daily = daily_metrics(gapped_readings(readings, block_bits))
    return with_residuals(with_meter_deltas(daily)).select(*REPORT_COLUMNS)


def full_day_report(readings: DataFrame) -> DataFrame:
    """Sensor figures and meter deltas for days with full readings.

    Needs no arrival order, so it skips the gap scan entirely.
    """
    return with_meter_deltas(daily_full_metrics(distinct_readings(only_full(readings))))


def admitted_water_by_day(readings: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    gapped = gapped_readings(readings.select("home_id", "seq", "timeday", "w1"), block_bits)
    return daily_water(gapped.filter(admitted()))


def _metric(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return full_day_report(load_readings(spark, tables_dir)).select("home_id", "day", name)


# One job per daily figure: (spark, tables_dir) -> DataFrame.


def daily_avg_th1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "avgTh1")


def daily_avg_th2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "avgTh2")


def daily_sum_hvac1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "sumHvac1")


def daily_sum_hvac2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "sumHvac2")


def daily_sum_miac1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "sumMiac1")


def daily_sum_miac2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "sumMiac2")


def daily_max_etot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "maxEtot")


def daily_sum_mov1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "sumMov1")


def daily_max_wtot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "maxWtot")


def delta_etot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "diffMaxEtot")


def delta_wtot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "diffMaxWtot")


def daily_sum_w1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admitted_water_by_day(load_readings(spark, tables_dir))


def residual_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    full = full_day_report(load_readings(spark, tables_dir))
    return full.select(
        "home_id", "day", (F.col("diffMaxEtot") - appliance_total()).alias("aggDayEtot_Hvac_Miac")
    )


def residual_water_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        daily_report(load_readings(spark, tables_dir))
        .filter(F.col("aggDiffWto_DayW1").isNotNull())
        .select("home_id", "day", "aggDiffWto_DayW1")
    )


def appliance_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appliance_union(full_day_report(load_readings(spark, tables_dir)))


def appliance_running_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appliance_running_sum(full_day_report(load_readings(spark, tables_dir)))


def residual_asof_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of energy residual with the deltas of odd days of the year withheld.

    Withholding half the deltas makes both carry-forward (a running sum on an
    odd day takes the latest earlier delta) and pass-through (no delta yet)
    happen on real data.
    """
    full = full_day_report(load_readings(spark, tables_dir))
    return residual_asof_daily(full, F.dayofyear("day") % 2 == 0)


def watermark_drop_w1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily water as a one-day event-time watermark per home leaves it."""
    readings = load_readings(spark, tables_dir).select("home_id", "seq", "timeday", "w1")
    return daily_water_under_watermark(gapped_readings(readings, keep_block=True))


def daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_report(load_readings(spark, tables_dir))


BACKFILL_START = dt.date(2024, 6, 1)
BACKFILL_END = dt.date(2024, 6, 30)


def report_for_days(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Report rows whose day lies in ``[start, end]``, computed over all rows.

    Deltas still refer to the latest earlier day with full readings, even
    before the range, and admission is decided over whole arrival orders.
    """
    return daily_report(readings).filter(F.col("day").between(F.lit(start), F.lit(end)))


def daily_report_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_for_days(load_readings(spark, tables_dir), BACKFILL_START, BACKFILL_END)


def write_daily_report(spark: SparkSession, readings_path: str, report_path: str) -> DataFrame:
    """Compute the report from a readings path and store it partitioned by day."""
    report = daily_report(spark.read.parquet(readings_path))
    clustered(report, "day").write.mode("overwrite").partitionBy("day").parquet(report_path)
    return spark.read.parquet(report_path)


def backfill_daily_report(
    spark: SparkSession, readings_path: str, report_path: str, start: dt.date, end: dt.date
) -> None:
    """Recompute ``[start, end]`` and replace only those day partitions.

    Uses dynamic partition overwrite, so other days stay untouched and a
    rerun writes the same files' contents again.  A stored day of the range
    that has no rows any more is overwritten with none.
    """
    rows = report_for_days(spark.read.parquet(readings_path), start, end)
    (
        clustered(rows, "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(report_path)
    )
    # The write above leaves out days without rows; there are at most as many as the range has.
    stored = spark.read.parquet(report_path).filter(F.col("day").between(F.lit(start), F.lit(end)))
    kept = [r.day for r in rows.select("day").distinct().collect()]
    for r in stored.filter(~F.col("day").isin(kept)).select("day").distinct().collect():
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{report_path}/day={r.day}")


# The results of the jobs above stated in SQL (DuckDB, over a ``readings`` view); the tests compare them.


def _report_columns_sql(*cols: str, where: str = "TRUE") -> str:
    return f"SELECT home_id, day, {', '.join(cols)} FROM ({DAILY_REPORT_SQL}) WHERE {where}"


_FULL_DAY = "maxEtot IS NOT NULL"
DAILY_AVG_TH1_SQL = _report_columns_sql("avgTh1", where=_FULL_DAY)
DAILY_AVG_TH2_SQL = _report_columns_sql("avgTh2", where=_FULL_DAY)
DAILY_SUM_HVAC1_SQL = _report_columns_sql("sumHvac1", where=_FULL_DAY)
DAILY_SUM_HVAC2_SQL = _report_columns_sql("sumHvac2", where=_FULL_DAY)
DAILY_SUM_MIAC1_SQL = _report_columns_sql("sumMiac1", where=_FULL_DAY)
DAILY_SUM_MIAC2_SQL = _report_columns_sql("sumMiac2", where=_FULL_DAY)
DAILY_MAX_ETOT_SQL = _report_columns_sql("maxEtot", where=_FULL_DAY)
DAILY_SUM_MOV1_SQL = _report_columns_sql("sumMov1", where=_FULL_DAY)
DAILY_MAX_WTOT_SQL = _report_columns_sql("maxWtot", where=_FULL_DAY)
DAILY_SUM_W1_SQL = _report_columns_sql("sumW1", where="sumW1 IS NOT NULL")
DELTA_ETOT_SQL = _report_columns_sql("diffMaxEtot", where=_FULL_DAY)
DELTA_WTOT_SQL = _report_columns_sql("diffMaxWtot", where=_FULL_DAY)
RESIDUAL_ENERGY_SQL = _report_columns_sql("aggDayEtot_Hvac_Miac", where=_FULL_DAY)
RESIDUAL_WATER_SQL = _report_columns_sql("aggDiffWto_DayW1", where="aggDiffWto_DayW1 IS NOT NULL")
DAILY_REPORT_BACKFILL_SQL = _report_columns_sql(
    "avgTh1, avgTh2, sumHvac1, sumHvac2, sumMiac1, sumMiac2, maxEtot, sumMov1, sumW1, maxWtot, "
    "diffMaxEtot, diffMaxWtot, aggDiffWto_DayW1, aggDayEtot_Hvac_Miac",
    where="day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'",
)

# The four appliance sums stacked, one row per home, day and metric.
APPLIANCE_UNION_SQL = f"""
SELECT home_id, day, metric, value FROM ({DAILY_REPORT_SQL})
UNPIVOT (value FOR metric IN (sumHvac1, sumHvac2, sumMiac1, sumMiac2))
"""

# Running appliance total in the order sumHvac1, sumHvac2, sumMiac1, sumMiac2.
APPLIANCE_RUNNING_SUM_SQL = f"""
SELECT home_id, day, metric,
       sum(value) OVER (PARTITION BY home_id, day ORDER BY
           CASE metric WHEN 'sumHvac1' THEN 1 WHEN 'sumHvac2' THEN 2 WHEN 'sumMiac1' THEN 3 ELSE 4 END
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM ({APPLIANCE_UNION_SQL})
"""

# Running sums against the latest even-day meter delta on or before the day.
RESIDUAL_ASOF_SQL = f"""
WITH rs AS ({APPLIANCE_RUNNING_SUM_SQL}),
     dl AS (SELECT home_id, day, diffMaxEtot FROM ({DAILY_REPORT_SQL})
            WHERE maxEtot IS NOT NULL AND dayofyear(day) % 2 = 0),
     j AS (SELECT rs.*, dl.diffMaxEtot AS latest
           FROM rs ASOF LEFT JOIN dl ON rs.home_id = dl.home_id AND rs.day >= dl.day)
SELECT home_id, day, metric, coalesce(latest - running_sum, running_sum) AS value FROM j
"""

# Admitted rows kept by a per-home one-day watermark, summed per day.
WATERMARK_DROP_W1_SQL = """
WITH g AS (
    SELECT home_id, seq, timeday, w1,
           lag(timeday) OVER (PARTITION BY home_id ORDER BY seq) - timeday AS gap
    FROM (SELECT DISTINCT ON (home_id, seq) home_id, seq, timeday, w1 FROM readings)
), a AS (
    SELECT *, max(timeday) OVER (PARTITION BY home_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM g WHERE gap <= 172800
)
SELECT home_id, DATE '1970-01-01' + CAST(floor(timeday / 86400) AS INTEGER) AS day,
       CAST(sum(CAST(coalesce(w1, 0) AS DECIMAL(24, 6))) AS DOUBLE) AS sumW1
FROM a
WHERE hi IS NULL OR (floor(timeday / 86400) + 1) * 86400 > hi - 86400
GROUP BY 1, 2
"""
