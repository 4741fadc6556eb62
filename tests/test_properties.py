"""Properties of the batch jobs, on real tables and on generated rows."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators.lateness import admitted, arrival_gaps, ten_days_late, two_days_late, watermark_kept
from meterline.operators.rollup import daily_water_under_watermark
from meterline.plans import daily, late
from meterline.schema import READING_SCHEMA


def test_feed_laws(spark, data_root):
    g = late._gapped(spark, os.path.join(data_root, "sf0.01"))
    adm = g.filter(admitted()).select("home_id", "seq")
    two = g.filter(two_days_late()).select("home_id", "seq")
    ten = g.filter(ten_days_late()).select("home_id", "seq")
    assert two.subtract(adm).count() == 0
    assert ten.intersect(adm).count() == 0
    assert two.count() > 0 and ten.count() > 0


def test_deltas_telescope(spark, data_root):
    full = daily.full_day_report(daily.load_readings(spark, os.path.join(data_root, "sf0.01")))
    per_home = full.groupBy("home_id").agg(
        F.sum("diffMaxEtot").alias("s"),
        F.max_by("maxEtot", "day").alias("last"),
        F.min_by("maxEtot", "day").alias("first"),
    )
    assert per_home.filter(F.abs(F.col("s") - (F.col("last") - F.col("first"))) > 1e-6).count() == 0


def test_partitioning_does_not_change_the_report(spark, data_root):
    readings = daily.load_readings(spark, os.path.join(data_root, "sf0.001"))
    a = sorted(daily.daily_report(readings).collect(), key=repr)
    b = sorted(daily.daily_report(readings.repartition(7, "timeday"), block_bits=3).collect(), key=repr)
    assert a == b


def _brute_gaps(rows):
    """Per home in seq order, copies once: previous time minus this time."""
    out = {}
    by_home = {}
    for home, seq, t, _ in rows:
        by_home.setdefault(home, {})[seq] = t
    for home, seqs in by_home.items():
        prev = None
        for seq in sorted(seqs):
            out[(home, seq)] = None if prev is None else prev - seqs[seq]
            prev = seqs[seq]
    return out


def _brute_kept(rows, gaps):
    kept = set()
    by_home = {}
    for home, seq, t, _ in rows:
        by_home.setdefault(home, {})[seq] = t
    for home, seqs in by_home.items():
        hi = None
        for seq in sorted(seqs):
            g = gaps[(home, seq)]
            if g is None or g > 172800:
                continue
            t = seqs[seq]
            day_end = (t // 86400 + 1) * 86400
            if hi is None or day_end > hi - 86400:
                kept.add((home, seq))
            hi = t if hi is None else max(hi, t)
    return kept


row = st.tuples(
    st.integers(0, 2),  # home
    st.integers(0, 40),  # seq
    st.integers(1_700_000_000, 1_700_000_000 + 20 * 86400).map(lambda t: t - t % 900),
    st.floats(0, 1.5, allow_nan=False).map(lambda w: round(w, 2)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.integers(0, 4))
def test_gaps_and_watermark_match_brute_force(spark, rows, bits):
    # Made-up readings: a copy of a (home, seq) repeats its first time, as resent copies do.
    first = {}
    for home, seq, t, w in rows:
        first.setdefault((home, seq), (t, w))
    data = []
    for home, seq, _, _ in rows:
        t, w = first[(home, seq)]
        data.append((home, seq, t, dt.datetime.fromtimestamp(t, dt.timezone.utc), *[None] * 8, w, None))
    df = spark.createDataFrame(data, READING_SCHEMA)
    dedup = df.dropDuplicates(["home_id", "seq"])
    g = arrival_gaps(dedup, block_bits=bits, stored=df)
    got = {(r.home_id, r.seq): r.gap for r in g.collect()}
    brute = _brute_gaps([(h, s, *first[(h, s)]) for h, s in first])
    assert got == brute
    want_kept = _brute_kept([(h, s, *first[(h, s)]) for h, s in first], brute)
    kept = {(r.home_id, r.seq) for r in watermark_kept(g, block_bits=bits).collect()}
    assert kept == want_kept
    g_block = arrival_gaps(dedup, block_bits=bits, stored=df, keep_block=True)
    kept_block = {(r.home_id, r.seq) for r in watermark_kept(g_block, block_bits=bits).collect()}
    assert kept_block == want_kept
    want_water: dict = {}
    for key in want_kept:
        t, w = first[key]
        day = (key[0], dt.date(1970, 1, 1) + dt.timedelta(t // 86400))
        want_water[day] = round(want_water.get(day, 0) + w, 2)
    assert {(r.home_id, r.day): round(r.sumW1, 2) for r in daily_water_under_watermark(g_block).collect()} == want_water


def test_asof_join_equals_single_pass(spark, data_root):
    """The two-input as-of join and the one-table form give the same residuals."""
    from meterline.operators.balance import residual_asof, residual_asof_daily
    from meterline.operators.rollup import appliance_running_sum

    full = daily.full_day_report(daily.load_readings(spark, os.path.join(data_root, "sf0.01")))
    keep = F.dayofyear("day") % 3 == 0
    deltas = full.filter(keep).select("home_id", "day", "diffMaxEtot")
    a = residual_asof(appliance_running_sum(full), deltas).collect()
    b = residual_asof_daily(full, keep).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
