"""The blocked arrival-order scans equal a plain per-home window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterline.operators.arrival import with_previous, with_running_max_before


@pytest.fixture(scope="module")
def rows(spark):
    # Several homes, sparse sequence numbers with gaps, and nulls in the value.
    data = []
    for home in range(4):
        seq = 0
        for i in range(300):
            seq += 1 + (i * 7 + home) % 5
            v = None if (i + home) % 17 == 0 else (i * 37 + home * 11) % 101 - 50
            data.append((home, seq, v))
    return spark.createDataFrame(data, "home_id long, seq long, v long")


@pytest.mark.parametrize("bits", [0, 2, 4, 30])
def test_previous_matches_window(rows, bits):
    w = Window.partitionBy("home_id").orderBy("seq")
    want = {(r.home_id, r.seq): r.p for r in rows.withColumn("p", F.lag("v").over(w)).collect()}
    got = {(r.home_id, r.seq): r.p for r in with_previous(rows, "v", "p", block_bits=bits).collect()}
    assert got == want


@pytest.mark.parametrize("bits", [0, 2, 4, 30])
def test_running_max_matches_window(rows, bits):
    w = Window.partitionBy("home_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.home_id, r.seq): r.m for r in rows.withColumn("m", F.max("v").over(w)).collect()}
    got = {(r.home_id, r.seq): r.m for r in with_running_max_before(rows, "v", "m", block_bits=bits).collect()}
    assert got == want
