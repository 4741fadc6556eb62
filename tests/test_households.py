"""Statements and forecasts for households, on rows made up for the tests and on the tables."""

import datetime as dt
import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from meterline.operators.forecast import daily_energy, next_day_forecast
from meterline.operators.statement import group_medians, household_statements
from meterline.plans import households
from meterline.plans.daily import full_day_report, load_readings


def test_group_medians(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([draw.uniform(-5, 5), 2.5, 0.0])) for _ in range(301)]
    rows += [("one", 4.25), ("two", 1.0), ("two", 9.5), ("none", None)]
    got = group_medians(spark.createDataFrame(rows, "name string, v double"), ["name"], "v", "m").collect()
    want = {k: median(v for name, v in rows if name == k) for k in ("a", "b", None, "one", "two")}
    assert dict(got) == pytest.approx(want) and len(got) == 5


def test_statement_of_gaps_and_replaced_meters(spark):
    """Two homes of one region: one with a missing day and an unreadable one, one with a new meter."""
    days = [
        (1, "2024-01-30", 100.0, 10.0), (1, "2024-01-31", -1.0, 12.0), (1, "2024-02-02", 130.0, 15.0),
        (1, "2024-02-03", 140.0, -1.0), (2, "2024-02-01", 500.0, 50.0), (2, "2024-02-02", 7.0, 60.0),
        (2, "2024-02-03", 27.0, -1.0),
    ]
    report = spark.createDataFrame(days, "home_id long, day string, maxEtot double, maxWtot double").withColumns(
        {"day": F.to_date("day"), **{name: F.lit(1.0) for name in ("sumHvac1", "sumHvac2", "sumMiac1", "sumMiac2")}}
    )
    homes = spark.createDataFrame([(1, None), (2, None)], "home_id long, region string")
    february = dt.date(2024, 2, 1)
    assert sorted(map(tuple, household_statements(report, homes).collect())) == [
        (1, february, None, 4, 40.0, 3.0, 8.0, 15.0),
        (2, february, None, 1, 20.0, 10.0, 4.0, 15.0),
    ]


def test_forecast_beats_repeating_the_last_day(spark, data_root):
    row = households.next_day_forecast_error(spark, os.path.join(data_root, "sf0.01")).first()
    assert row.n_days >= 500 and row.error <= 0.9 * row.error_of_repeating


def test_later_readings_change_no_forecast(spark, data_root):
    daily = daily_energy(full_day_report(load_readings(spark, os.path.join(data_root, "sf0.001")))).cache()
    until = dt.date(2024, 6, 15)
    changed = daily.withColumn("used", F.when(F.col("day") >= F.lit(until), F.col("used") * 7 + 3).otherwise(F.col("used")))
    columns = ["home_id", "day", "forecast"]
    results = [
        {r[:2]: r[2] for r in next_day_forecast(rows).where(F.col("day") <= F.lit(until)).select(*columns).collect()}
        for rows in (daily, changed, daily.where(F.col("day") < F.lit(until)))
    ]
    assert results[0] and results[0] == pytest.approx(results[1]) and results[0] == pytest.approx(results[2])
    assert min(results[0].values()) >= 0
