"""Jobs for the people who live in the homes and those who supply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.forecast import daily_energy, forecast_error, next_day_forecast
from meterline.operators.statement import household_statements
from meterline.plans.daily import DAILY_REPORT_SQL, full_day_report, load_readings
from meterline.plans.fleet import FLEET_DAILY_REPORT_SQL, fleet_readings
from meterline.schema import READING_COLUMNS
from meterline.session import scratch_path
from meterline.sources.tables import clustered, read_table


def household_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home's metered energy and water by month, beside its region's usual energy use.

    Daily figures are written once, since medians need the months twice.
    """
    path = scratch_path(spark, "fleet-days")
    full_day_report(fleet_readings(spark, tables_dir)).write.parquet(path)
    return household_statements(spark.read.parquet(path), read_table(spark, tables_dir, "homes"))


def write_household_statements(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Store the statements by month; a rerun replaces them with the same rows."""
    statements = household_statement_job(spark, tables_dir)
    clustered(statements, "month", "home_id").write.mode("overwrite").partitionBy("month").parquet(out_path)


def next_day_energy_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each home's appliances will use on the next day, for every day of 2024.

    Homes of the metering trial (``trial_readings``) take part.
    """
    trial = read_table(spark, tables_dir, "trial_readings").select(*READING_COLUMNS)
    path = scratch_path(spark, "daily-energy")
    daily_energy(full_day_report(load_readings(spark, tables_dir).unionByName(trial))).write.parquet(path)
    return next_day_forecast(spark.read.parquet(path)).where(F.year("day") == 2024)


def next_day_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the forecasts' mean error, and that of repeating the previous day."""
    return forecast_error(next_day_energy_forecast_job(spark, tables_dir))


# The statements in SQL (DuckDB, over the tables' views); the tests compare them.
HOUSEHOLD_STATEMENT_SQL = f"""
WITH d AS (SELECT * FROM ({FLEET_DAILY_REPORT_SQL}) WHERE maxEtot IS NOT NULL),
e AS (
    SELECT a.home_id, a.day, a.maxEtot - b.maxEtot AS energy, a.day - b.day AS n_days,
           a.sumHvac1 + a.sumHvac2 + a.sumMiac1 + a.sumMiac2 AS appliances
    FROM d a ASOF JOIN (SELECT * FROM d WHERE maxEtot > 0) b ON a.home_id = b.home_id AND a.day > b.day
    WHERE a.maxEtot > 0 AND a.maxEtot >= b.maxEtot
),
w AS (
    SELECT a.home_id, date_trunc('month', a.day) AS month, sum(a.maxWtot - b.maxWtot) AS water
    FROM d a ASOF JOIN (SELECT * FROM d WHERE maxWtot > 0) b ON a.home_id = b.home_id AND a.day > b.day
    WHERE a.maxWtot > 0 AND a.maxWtot >= b.maxWtot
    GROUP BY 1, 2
),
m AS (
    SELECT home_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(n_days) AS n_days, sum(energy) AS energy,
           sum(appliances) AS appliances
    FROM e GROUP BY 1, 2
)
SELECT m.home_id, m.month, h.region, CAST(m.n_days AS BIGINT) AS n_days, m.energy, w.water, m.appliances,
       median(m.energy / m.n_days) OVER (PARTITION BY m.month, h.region) AS region_energy
FROM m JOIN homes h USING (home_id) LEFT JOIN w ON w.home_id = m.home_id AND w.month = m.month
"""
