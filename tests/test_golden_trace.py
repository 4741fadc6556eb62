"""A hand-made 13-row trace of one home covering every gap rule and daily figure.

All values are made up for the test.  The expected results were worked out by
hand from the rules: first row never admitted, exactly two days late, a gap
of eight days, an old row admitted because it follows another old row, a
freezing full row whose water still counts, a missing day, and a repeated
time.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.lateness import admitted, arrival_gaps, ten_days_late, two_days_late, watermark_kept
from meterline.operators.rollup import daily_water
from meterline.plans.daily import daily_report
from meterline.schema import READING_SCHEMA
from meterline.sources.readings import full_readings

D = dt.datetime


def t(month, day, hh, mm):
    return int(D(2024, month, day, hh, mm, tzinfo=dt.timezone.utc).timestamp())


# seq, time, th1, th2, hvac1, hvac2, miac1, miac2, etot, mov1, w1, wtot
FULL = [
    (1, t(11, 15, 0, 0), 12, 16, 0, 0, 10, 20, 1000, 0, 0.25, 100),
    (2, t(11, 15, 23, 45), 15, 19, 50, 100, 30, 40, 1000, 1, 0.5, 100),
    (3, t(11, 16, 0, 0), 20, 24, 100, 200, 10, 10, 1600, 1, 0.75, 110),
    (4, t(11, 16, 12, 0), 0, 4, 50, 100, 5, 5, 1700, 1, 0.25, 115),
    (5, t(11, 17, 6, 0), 30, 33, 0, 0, 15, 25, 2000, 0, 1.0, 120),
    (9, t(11, 17, 23, 45), 21, 26, 50, 100, 5, 5, 2100, 1, 0.0, 125),
    (11, t(11, 19, 0, 0), 18, 22, 0, 0, 20, 20, 3000, 0, 0.5, 150),
]
SPARSE = [
    (6, t(11, 15, 6, 0), 0.5),
    (7, t(11, 7, 6, 0), 0.75),
    (8, t(11, 7, 6, 15), 0.25),
    (10, t(11, 15, 23, 45), 0.25),
    (12, t(11, 15, 0, 0), 1.0),
    (13, t(11, 8, 0, 0), 0.5),
]
GAPS = {1: None, 2: -85500, 3: -900, 4: -43200, 5: -64800, 6: 172800, 7: 691200, 8: -900,
        9: -927000, 10: 172800, 11: -260100, 12: 345600, 13: 604800}


@pytest.fixture(scope="module")
def trace(spark):
    rows = []
    for seq, tt, *vals in FULL:
        rows.append((7, seq, tt, D.fromtimestamp(tt, dt.timezone.utc), *vals))
    for seq, tt, w1 in SPARSE:
        rows.append((7, seq, tt, D.fromtimestamp(tt, dt.timezone.utc), None, None, None, None, None, None, None, None, w1, None))
    # A resent copy of row 5 must count once.
    rows.append(rows[4])
    return spark.createDataFrame(rows, READING_SCHEMA)


@pytest.mark.parametrize("bits", [0, 1, 20])
def test_gaps(trace, bits):
    got = {r.seq: r.gap for r in arrival_gaps(trace.dropDuplicates(["home_id", "seq"]), block_bits=bits).collect()}
    assert got == GAPS


def test_routing(trace):
    g = arrival_gaps(trace.dropDuplicates(["home_id", "seq"]), block_bits=1)
    seqs = lambda p: sorted(r.seq for r in g.filter(p).collect())
    assert seqs(admitted()) == [2, 3, 4, 5, 6, 8, 9, 10, 11]
    assert seqs(two_days_late()) == [6, 10]
    assert seqs(ten_days_late()) == [7, 13]
    assert sorted(r.seq for r in full_readings(trace).collect()) == [1, 2, 3, 5, 9, 11]


def test_watermark_drop(trace):
    g = arrival_gaps(trace.dropDuplicates(["home_id", "seq"]), block_bits=1)
    kept = watermark_kept(g, block_bits=1)
    assert sorted(r.seq for r in kept.collect()) == [2, 3, 4, 5, 9, 11]
    sums = {str(r.day): r.sumW1 for r in daily_water(kept).collect()}
    assert sums == {"2024-11-15": 0.5, "2024-11-16": 1.0, "2024-11-17": 1.0, "2024-11-19": 0.5}


EXPECTED = {
    # day: avgTh1 avgTh2 sumHvac1 sumHvac2 sumMiac1 sumMiac2 maxEtot sumMov1 sumW1 maxWtot
    #      diffMaxEtot diffMaxWtot aggDiffWto_DayW1 aggDayEtot_Hvac_Miac
    "2024-11-07": (None,) * 8 + (0.25,) + (None,) * 5,
    "2024-11-15": (13.5, 17.5, 50, 100, 40, 60, 1000, 1, 1.25, 100, 0, 0, -1.25, -250),
    "2024-11-16": (20, 24, 100, 200, 10, 10, 1600, 1, 1, 110, 600, 10, 9, 280),
    "2024-11-17": (25.5, 29.5, 50, 100, 20, 30, 2100, 1, 1, 125, 500, 15, 14, 300),
    "2024-11-19": (18, 22, 0, 0, 20, 20, 3000, 0, 0.5, 150, 900, 25, 24.5, 860),
}


@pytest.mark.parametrize("bits", [1, 20])
def test_daily_report(trace, bits):
    got = {str(r.day): tuple(r)[2:] for r in daily_report(trace, block_bits=bits).collect()}
    assert set(got) == set(EXPECTED)
    for day, want in EXPECTED.items():
        assert got[day] == pytest.approx(want, nan_ok=False) if None not in want else got[day] == want, day


def test_homes_do_not_affect_each_other(trace):
    other = trace.withColumn("home_id", F.lit(8)).withColumn("timeday", F.col("timeday") + 86400 * 3)
    both = trace.unionByName(other)
    one = sorted(tuple(r)[1:] for r in daily_report(trace).collect())
    mixed = sorted(tuple(r)[1:] for r in daily_report(both).filter("home_id = 7").collect())
    assert one == mixed
