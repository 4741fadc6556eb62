"""Data-quality and fleet views over readings and the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import utc_day
from meterline.operators.lateness import admitted, over_two_under_seven, ten_days_late, two_days_late
from meterline.sources.readings import is_full, is_sparse


def reading_quality(stored: DataFrame, gapped: DataFrame) -> DataFrame:
    """Per-home counts of copies, sparse rows, freezing drops and late routing.

    ``stored`` is the readings table as stored (copies included); ``gapped``
    its distinct readings with arrival gaps.  Both sides aggregate per home
    with a map-side partial step before the small per-home join.
    """
    n_rows = stored.groupBy("home_id").agg(F.count(F.lit(1)).alias("n_rows"))
    as_long = lambda c: F.sum(c.cast("long")).alias
    per_home = gapped.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        as_long(is_full())("n_full"),
        as_long(is_sparse())("n_sparse"),
        as_long(admitted())("n_admitted"),
        as_long(two_days_late())("n_two_day"),
        as_long(ten_days_late())("n_ten_day"),
        as_long(over_two_under_seven())("n_dropped"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.when(is_full(), utc_day())).alias("n_full_days"),
    )
    return n_rows.join(per_home, "home_id", "inner").select(
        "home_id", "n_rows", "n_readings", "n_full", "n_sparse", "n_admitted", "n_two_day", "n_ten_day",
        "n_dropped", "first_ts", "last_ts", "n_full_days",
    )


def missing_full_days(readings: DataFrame) -> DataFrame:
    """Dates strictly inside each home's span of full days that have no full reading.

    ``has_rows`` tells whether the home has any row on that date.  The
    candidate dates come from ``sequence`` over each home's span: their
    number is bounded by the calendar, not by the data volume.
    """
    days = readings.select("home_id", utc_day().alias("day"), is_full().alias("_full"))
    per_day = days.groupBy("home_id", "day").agg(F.max("_full").alias("_any_full"))
    full_days = per_day.filter("_any_full").select("home_id", "day")
    spans = full_days.groupBy("home_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    candidates = spans.filter(F.datediff("_last", "_first") >= 2).select(
        "home_id",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("day"),
    )
    return (
        candidates.join(per_day, ["home_id", "day"], "left")
        .filter(~F.coalesce(F.col("_any_full"), F.lit(False)))
        .select("home_id", "day", F.col("_any_full").isNotNull().alias("has_rows"))
    )


def region_balance(report: DataFrame, homes: DataFrame) -> DataFrame:
    """Per region and day: reporting homes and their summed residuals.

    Only report rows with full readings count; homes unknown to ``homes`` or
    without a region fall in region null.  Grouping by region concentrates
    many homes on few keys, so the partial aggregate before the shuffle is
    what keeps this cheap.
    """
    regions = homes.select("home_id", "region")
    return (
        report.filter(F.col("maxEtot").isNotNull())
        .join(regions, "home_id", "left")
        .groupBy("region", "day")
        .agg(
            F.count(F.lit(1)).alias("n_homes"),
            F.sum("aggDayEtot_Hvac_Miac").alias("energy_residual"),
            F.sum("aggDiffWto_DayW1").alias("water_residual"),
        )
    )


def meter_resets(full_days: DataFrame) -> DataFrame:
    """Days on which a meter reading fell below the previous full day's: a replaced meter.

    ``full_days`` holds one row per home and day with full readings and the
    meter deltas.  One row per home, day and meter (``etot`` or ``wtot``)
    with a negative delta: the new daily maximum, the previous one and the
    drop.  A day where the meter could not be read (maximum -1) counts too,
    since it breaks the day-over-day balance the same way.
    """
    meters = [
        F.struct(
            F.lit(meter).alias("meter"),
            F.col(mx).alias("max_value"),
            (F.col(mx) - F.col(diff)).alias("previous_max"),
            (-F.col(diff)).alias("drop"),
        )
        for meter, mx, diff in (("etot", "maxEtot", "diffMaxEtot"), ("wtot", "maxWtot", "diffMaxWtot"))
    ]
    return full_days.select("home_id", "day", F.inline(F.array(*meters))).filter(F.col("drop") > 0)


def hourly_profile(full: DataFrame, homes: DataFrame) -> DataFrame:
    """Mean energy per reading by home and hour of the home's own wall clock.

    ``full`` holds distinct full readings (nulls read 0).  The hour is taken
    at the home's fixed UTC offset; homes unknown to ``homes`` are left out.
    One row per home and local hour with readings: their count, mean air
    conditioner energy (hvac1 + hvac2), mean other-appliance energy
    (miac1 + miac2) and mean first temperature.  A partial aggregate per
    task keeps a busy home cheap.
    """
    offsets = homes.select("home_id", "utc_offset_s")
    local_hour = F.pmod(F.floor((F.col("timeday") + F.col("utc_offset_s")) / 3600), F.lit(24)).cast("int")
    return (
        full.join(offsets, "home_id", "inner")
        .groupBy("home_id", local_hour.alias("local_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg(F.col("hvac1") + F.col("hvac2")).alias("avg_hvac"),
            F.avg(F.col("miac1") + F.col("miac2")).alias("avg_other"),
            F.avg("th1").alias("avg_th1"),
        )
    )


def leak_alert_days(
    report: DataFrame, spread_factor: float = 3.0, min_days: int = 3, figure: str = "aggDiffWto_DayW1"
) -> DataFrame:
    """Days in runs where a home's water residual stays well above its usual level.

    ``report`` holds one row per home and day with the water residual
    ``aggDiffWto_DayW1`` (meter delta minus admitted water use), or another
    ``figure`` to watch in the same way, such as the energy residual.  Meter and
    sensor units differ from home to home, so no fixed threshold fits: each
    home's usual level is the median of its residuals and its spread the
    median absolute deviation from that median.  A day is high when its
    residual exceeds ``usual + spread_factor * spread``; high days on
    consecutive calendar dates form a run, and days of runs at least
    ``min_days`` long are returned with the run's first day and length.
    A home whose residuals are mostly one value has zero spread, so any day
    above that value is high there.

    Every step is a window partitioned by ``home_id`` over the daily table.
    A report computed by ``daily_report`` already arrives hash-partitioned
    by ``home_id``, so nothing is shuffled again; other input is shuffled
    once by home.  A home's window holds at most one row per calendar day,
    however many readings the home sent.
    """
    home = Window.partitionBy("home_id")
    residuals = report.filter(F.col(figure).isNotNull()).select("home_id", "day", F.col(figure).alias("residual"))
    with_usual = residuals.withColumn("usual", F.median("residual").over(home))
    with_spread = with_usual.withColumn("spread", F.median(F.abs(F.col("residual") - F.col("usual"))).over(home))
    high = with_spread.filter(F.col("residual") > F.col("usual") + F.lit(spread_factor) * F.col("spread"))
    # Consecutive dates minus their rank among the home's high days share one value per run.
    keyed = high.withColumn("_run", F.date_sub("day", F.row_number().over(home.orderBy("day"))))
    run = Window.partitionBy("home_id", "_run")
    return (
        keyed.withColumn("run_start", F.min("day").over(run))
        .withColumn("run_days", F.count(F.lit(1)).over(run))
        .filter(F.col("run_days") >= min_days)
        .select("home_id", "day", "residual", "usual", "spread", "run_start", "run_days")
    )
