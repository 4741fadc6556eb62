"""Forecast a home's energy use of the next day from the whole fleet's past.

A forecast is a weighted sum of a home's recent use: the last day, the means of
the last days with readings, and the same weekday a week before.  The weights
for a date are fitted by least squares to all homes' earlier dates, so later
readings can't change them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.rollup import appliance_total

SIGNALS = ["last", "mean3", "mean7", "mean28", "weekday"]

# Weights without any past to learn from: the mean of the last seven days.
START = np.array([0.0, 0.0, 1.0, 0.0, 0.0])

# How much energy use, in the readings' unit, counts as much evidence as the starting weights.
START_STRENGTH = 1600.0


def daily_energy(report: DataFrame) -> DataFrame:
    """``(home_id, day, used)``: what a home's appliances used on each day with full readings."""
    return report.where("sumHvac1 IS NOT NULL").select("home_id", "day", appliance_total().alias("used"))


def recent_use(daily: DataFrame) -> DataFrame:
    """One row per home and date that follows a day with readings: the signals, and ``energy`` if it is known."""
    date = F.unix_date("day")
    home = Window.partitionBy("home_id").orderBy(date)
    mean = lambda days: F.avg("used").over(home.rangeBetween(1 - days, 0))
    week_ago = F.first("used").over(home.rangeBetween(-6, -6))
    following = F.first("used").over(home.rangeBetween(1, 1))
    return daily.select(
        "home_id",
        F.date_add("day", 1).alias("day"),
        following.alias("energy"),
        F.col("used").alias("last"),
        *[mean(days).alias(f"mean{days}") for days in (3, 7, 28)],
        F.coalesce(week_ago, mean(7)).alias("weekday"),
    )


def daily_weights(recent: DataFrame) -> DataFrame:
    """The weights for each date, from all homes' earlier dates.

    Spark adds up each date's products of signals; the sums, one short row per
    calendar date, are solved on the driver.  Squared errors are divided by the
    size of the use, so that large homes don't decide for all.
    """
    size = F.sqrt(F.greatest(F.col("mean28") + F.col("energy"), F.lit(1.0)))
    scaled = {name: F.col(name) / size for name in [*SIGNALS, "energy"]}
    known = F.col("energy").isNotNull()
    products = [
        F.coalesce(F.sum(F.when(known, scaled[a] * scaled[b])), F.lit(0.0)) for a in SIGNALS for b in [*SIGNALS, "energy"]
    ]
    days = recent.groupBy("day").agg(F.array(*products).alias("products")).orderBy("day").collect()
    total = np.zeros((len(SIGNALS), len(SIGNALS) + 1))
    rows = []
    for day, sums in days:
        prior = START_STRENGTH * np.eye(len(SIGNALS))
        weights = np.linalg.solve(total[:, :-1] + prior, total[:, -1] + prior @ START)
        rows.append((day, weights.tolist()))
        total += np.array(sums).reshape(total.shape)
    return recent.sparkSession.createDataFrame(rows, "day date, weights array<double>")


def next_day_forecast(daily: DataFrame) -> DataFrame:
    """``(home_id, day, energy, forecast)`` for each date after a day with full readings.

    ``energy`` is null where the home has no full reading on the date.
    """
    recent = recent_use(daily)
    forecast = sum(F.col("weights")[i] * F.col(name) for i, name in enumerate(SIGNALS))
    return recent.join(F.broadcast(daily_weights(recent)), "day").select(
        "home_id", "day", "energy", F.greatest(forecast, F.lit(0.0)).alias("forecast")
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of repeating the previous day's energy, over the same rows."""
    home = Window.partitionBy("home_id").orderBy(F.unix_date("day"))
    repeated = forecasts.withColumn("_last", F.first("energy").over(home.rangeBetween(-1, -1)))
    both = repeated.where("energy IS NOT NULL AND _last IS NOT NULL")
    return both.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(F.col("forecast") - F.col("energy"))).alias("error"),
        F.avg(F.abs(F.col("_last") - F.col("energy"))).alias("error_of_repeating"),
    )
