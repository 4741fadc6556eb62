"""Fleet and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.quality import (
    hourly_profile,
    leak_alert_days,
    meter_resets,
    missing_full_days,
    reading_quality,
    region_balance,
)
from meterline.operators.balance import with_residuals
from meterline.plans.daily import DAILY_REPORT_SQL, daily_report, full_day_report, gapped_readings, load_readings
from meterline.plans.ingest import LOG_INGEST_READINGS_SQL, MESSAGE_DECODE_BATCH_SQL
from meterline.plans.raw import FULL_READINGS_SQL
from meterline.schema import READING_COLUMNS, REPORT_METRICS
from meterline.sources.logs import log_entries, log_readings, rejected_entries, rejected_lines
from meterline.sources.messages import decode_messages, rejected_messages
from meterline.sources.readings import distinct_readings, full_readings
from meterline.sources.tables import clustered, read_table


def reading_quality_by_home_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = load_readings(spark, tables_dir)
    return reading_quality(readings.select("home_id"), gapped_readings(readings))


def missing_reading_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings").select("home_id", "seq", "timeday", "th1")
    return missing_full_days(distinct_readings(readings))


def region_daily_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = daily_report(load_readings(spark, tables_dir))
    return region_balance(report, read_table(spark, tables_dir, "homes"))


def meter_resets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter replacements and unreadable days: negative day-over-day meter changes."""
    return meter_resets(full_day_report(load_readings(spark, tables_dir)))


def hourly_energy_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each home uses energy: per local hour of day, over full readings."""
    cols = ["home_id", "seq", "timeday", "th1", "hvac1", "hvac2", "miac1", "miac2"]
    full = full_readings(read_table(spark, tables_dir, "readings").select(*cols))
    return hourly_profile(full, read_table(spark, tables_dir, "homes"))


def leak_alert_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak signal: runs of three or more days of water residual far above the home's usual level."""
    return leak_alert_days(daily_report(load_readings(spark, tables_dir)))


def leak_alerts_from_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Leak alerts over a stored daily report (as ``write_daily_report`` lays it out).

    Reads only the home, day and water-residual columns of the table, so a
    daily alert run costs a three-column scan and one shuffle of the daily
    rows by home, not a pass over the readings.
    """
    report = spark.read.parquet(report_path).select("home_id", "day", "aggDiffWto_DayW1")
    return leak_alert_days(report)


def unexplained_energy_alert_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more days on which a home uses far more unexplained energy than usual.

    The sign of a heater or pump left on that no monitored appliance accounts
    for.  Homes of the metering trial (``trial_readings``) take part.
    """
    trial = read_table(spark, tables_dir, "trial_readings").select(*READING_COLUMNS)
    report = full_day_report(load_readings(spark, tables_dir).unionByName(trial))
    energy = report.withColumn("sumW1", F.lit(None).cast("double"))
    alerts = leak_alert_days(with_residuals(energy), figure="aggDayEtot_Hvac_Miac")
    return alerts.withColumnRenamed("residual", "aggDayEtot_Hvac_Miac").drop("spread")


def fleet_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of all homes, each from the channel that ``homes`` names for it."""
    homes = read_table(spark, tables_dir, "homes")
    sources = {
        "table": load_readings(spark, tables_dir),
        "queue": decode_messages(read_table(spark, tables_dir, "messages")),
        "logfile": log_readings(log_entries(read_table(spark, tables_dir, "log_lines")), homes),
    }
    parts = [
        df.select(*READING_COLUMNS).join(homes.where(F.col("channel") == name), "home_id", "left_semi")
        for name, df in sources.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fleet_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report of every home, however its readings come in."""
    report = daily_report(fleet_readings(spark, tables_dir))
    channels = read_table(spark, tables_dir, "homes").select("home_id", "channel")
    return report.join(channels, "home_id").select("home_id", "channel", "day", *REPORT_METRICS)


def write_fleet_report(spark: SparkSession, tables_dir: str, report_path: str, quarantine_path: str) -> None:
    """Store the fleet's report by day, and rejected messages and log lines with their reasons.

    A rerun replaces all of it with the same rows.
    """
    report = fleet_daily_report_job(spark, tables_dir)
    clustered(report, "day").write.mode("overwrite").partitionBy("day").parquet(report_path)
    rejected_messages(read_table(spark, tables_dir, "messages")).write.mode("overwrite").parquet(
        f"{quarantine_path}/messages"
    )
    lines = read_table(spark, tables_dir, "log_lines")
    entries = rejected_entries(log_entries(lines), read_table(spark, tables_dir, "homes"))
    rejected_lines(lines).unionByName(entries).write.mode("overwrite").parquet(f"{quarantine_path}/log_lines")


# The jobs' results stated in SQL (DuckDB, over ``readings`` and ``homes`` views); the tests compare them.

# Per-home quality counts over stored and distinct readings.
READING_QUALITY_BY_HOME_SQL = """
WITH g AS (
    SELECT *, lag(timeday) OVER (PARTITION BY home_id ORDER BY seq) - timeday AS gap
    FROM (SELECT DISTINCT ON (home_id, seq) * FROM readings)
),
n AS (SELECT home_id, count(*) AS n_rows FROM readings GROUP BY home_id)
SELECT g.home_id, any_value(n.n_rows) AS n_rows, count(*) AS n_readings,
       count(*) FILTER (WHERE coalesce(th1, 0) > 0) AS n_full,
       count(*) FILTER (WHERE th1 IS NULL AND th2 IS NULL AND hvac1 IS NULL AND hvac2 IS NULL AND miac1 IS NULL
                        AND miac2 IS NULL AND etot IS NULL AND mov1 IS NULL AND wtot IS NULL) AS n_sparse,
       count(*) FILTER (WHERE gap <= 172800) AS n_admitted,
       count(*) FILTER (WHERE gap = 172800) AS n_two_day,
       count(*) FILTER (WHERE gap >= 604800) AS n_ten_day,
       count(*) FILTER (WHERE gap > 172800 AND gap < 604800) AS n_dropped,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
       count(DISTINCT CASE WHEN coalesce(th1, 0) > 0 THEN floor(timeday / 86400) END) AS n_full_days
FROM g JOIN n USING (home_id)
GROUP BY g.home_id
"""

# Days strictly inside each home's span of full days without a full reading.
MISSING_READING_DAYS_SQL = """
WITH r AS (
    SELECT home_id, DATE '1970-01-01' + CAST(floor(timeday / 86400) AS INTEGER) AS day,
           bool_or(coalesce(th1, 0) > 0) AS any_full
    FROM (SELECT DISTINCT ON (home_id, seq) * FROM readings)
    GROUP BY 1, 2
),
s AS (SELECT home_id, min(day) AS f, max(day) AS l FROM r WHERE any_full GROUP BY home_id),
c AS (
    SELECT home_id, CAST(unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM s WHERE l - f >= 2
)
SELECT c.home_id, c.day, r.home_id IS NOT NULL AS has_rows
FROM c LEFT JOIN r USING (home_id, day)
WHERE NOT coalesce(r.any_full, false)
"""

# Reporting homes and summed residuals per region and day.
REGION_DAILY_BALANCE_SQL = f"""
SELECT h.region, d.day, count(*) AS n_homes,
       sum(d.aggDayEtot_Hvac_Miac) AS energy_residual, sum(d.aggDiffWto_DayW1) AS water_residual
FROM ({DAILY_REPORT_SQL}) d LEFT JOIN homes h USING (home_id)
WHERE d.maxEtot IS NOT NULL
GROUP BY 1, 2
"""

# Negative meter deltas per home, day and meter.
METER_RESETS_SQL = f"""
SELECT home_id, day, 'etot' AS meter, maxEtot AS max_value, maxEtot - diffMaxEtot AS previous_max, -diffMaxEtot AS drop
FROM ({DAILY_REPORT_SQL}) WHERE diffMaxEtot < 0
UNION ALL
SELECT home_id, day, 'wtot', maxWtot, maxWtot - diffMaxWtot, -diffMaxWtot
FROM ({DAILY_REPORT_SQL}) WHERE diffMaxWtot < 0
"""

# Mean energy per reading by home and local hour.
HOURLY_ENERGY_PROFILE_SQL = f"""
SELECT f.home_id, CAST(((floor((f.timeday + h.utc_offset_s) / 3600) % 24) + 24) % 24 AS INTEGER) AS local_hour,
       count(*) AS n_readings, avg(hvac1 + hvac2) AS avg_hvac, avg(miac1 + miac2) AS avg_other, avg(th1) AS avg_th1
FROM ({FULL_READINGS_SQL}) f JOIN homes h USING (home_id)
GROUP BY 1, 2
"""

# High water-residual days (above median + 3 median absolute deviations) in runs of 3 or more dates.
LEAK_ALERT_DAYS_SQL = f"""
WITH r AS (
    SELECT home_id, day, aggDiffWto_DayW1 AS residual
    FROM ({DAILY_REPORT_SQL}) WHERE aggDiffWto_DayW1 IS NOT NULL
),
u AS (SELECT *, median(residual) OVER (PARTITION BY home_id) AS usual FROM r),
s AS (SELECT *, median(abs(residual - usual)) OVER (PARTITION BY home_id) AS spread FROM u),
k AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY home_id ORDER BY day) AS INTEGER) AS run_key
    FROM s WHERE residual > usual + 3 * spread
),
g AS (
    SELECT *, min(day) OVER (PARTITION BY home_id, run_key) AS run_start,
           count(*) OVER (PARTITION BY home_id, run_key) AS run_days
    FROM k
)
SELECT home_id, day, residual, usual, spread, run_start, run_days FROM g WHERE run_days >= 3
"""

# High unexplained-energy days in runs of 3 or more dates, over ``readings`` and ``trial_readings`` together.
UNEXPLAINED_ENERGY_ALERT_DAYS_SQL = f"""
WITH readings AS (SELECT * FROM readings UNION ALL SELECT * FROM trial_readings),
r AS (
    SELECT home_id, day, aggDayEtot_Hvac_Miac FROM ({DAILY_REPORT_SQL}) WHERE aggDayEtot_Hvac_Miac IS NOT NULL
),
u AS (SELECT *, median(aggDayEtot_Hvac_Miac) OVER (PARTITION BY home_id) AS usual FROM r),
s AS (SELECT *, median(abs(aggDayEtot_Hvac_Miac - usual)) OVER (PARTITION BY home_id) AS spread FROM u),
k AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY home_id ORDER BY day) AS INTEGER) AS run_key
    FROM s WHERE aggDayEtot_Hvac_Miac > usual + 3 * spread
)
SELECT home_id, day, aggDayEtot_Hvac_Miac, usual, min(day) OVER run AS run_start, count(*) OVER run AS run_days
FROM k WINDOW run AS (PARTITION BY home_id, run_key) QUALIFY run_days >= 3
"""

# The daily report over each home's own channel.
_CHANNEL_COLUMNS = ", ".join(READING_COLUMNS)
FLEET_DAILY_REPORT_SQL = f"""
WITH q AS ({MESSAGE_DECODE_BATCH_SQL}),
l AS ({LOG_INGEST_READINGS_SQL}),
readings AS (
    SELECT {_CHANNEL_COLUMNS} FROM readings WHERE home_id IN (SELECT home_id FROM homes WHERE channel = 'table')
    UNION ALL
    SELECT {_CHANNEL_COLUMNS} FROM q WHERE home_id IN (SELECT home_id FROM homes WHERE channel = 'queue')
    UNION ALL
    SELECT {_CHANNEL_COLUMNS} FROM l WHERE home_id IN (SELECT home_id FROM homes WHERE channel = 'logfile')
)
SELECT home_id, h.channel, day, {", ".join(REPORT_METRICS)}
FROM ({DAILY_REPORT_SQL}) JOIN homes h USING (home_id)
"""
