"""Replacing old raw points of a store in use by hourly summaries."""

import datetime as dt
import os

import pytest
from meterline.streaming import upkeep
from tests.helpers import assert_same_rows

CUTOFF = dt.date(2024, 7, 1)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_late_points_and_purges_reach_summaries(spark, scratch):
    """Points of one home, made up for the test; two hours of one day."""
    hour = 3_600_000
    start = 1_700_000_000_000 // hour * hour
    schema = "home_id long, metric string, timestamp long, value double, seq long"

    def write(batch_id, *points):
        rows = [(1, metric, start + ms, value, seq) for seq, (metric, ms, value) in enumerate(points, 10 * batch_id)]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/points/batch_id={batch_id}")

    write(0, ("th1", 0, 5.0), ("th1", 60_000, 7.0), ("th1", hour, 4.0), ("w1", 0, 0.5), ("sumW1", 0, 9.0))
    upkeep.age_out(spark, scratch, CUTOFF)
    write(1, ("th1", 120_000, 1.0))
    upkeep.age_out(spark, scratch, CUTOFF)
    first = (1, "th1", start, 3, 13.0, 1.0, 7.0)
    second = (1, "th1", start + hour, 1, 4.0, 4.0, 4.0)
    others = [(1, "sumW1", start, 1, 9.0, 9.0, 9.0), (1, "w1", start, 1, 0.5, 0.5, 0.5)]
    assert_same_rows(rows_of(upkeep.stored_summaries(spark, scratch)), [first, second, *others])

    asked = spark.createDataFrame([(1, "th1", None, start + 1)], "request_id long, metric string, home_id long, start_ms long")
    assert rows_of(upkeep.purge_streamed_store(spark, scratch, asked)) == [(1, 1)]
    assert_same_rows(rows_of(upkeep.stored_summaries(spark, scratch)), [first, *others])
