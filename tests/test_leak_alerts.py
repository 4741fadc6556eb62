"""Leak alerts: runs of high water-residual days, against a brute-force version."""

import datetime as dt
import os
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.operators.quality import leak_alert_days
from meterline.plans import daily, fleet

D0 = dt.date(2024, 3, 1)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


# Made-up daily residuals for the test, not measured data.
def _rows():
    rows = []
    # Home 1: steady near 10 with a 4-day leak, a 2-day bump, and a 3-day bump broken by a missing date.
    base = [10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 11.0, 9.0, 10.0, 10.2, 9.8, 10.1]
    for i, v in enumerate(base):
        rows.append((1, _day(i), v))
    for i, v in zip(range(20, 24), [60.0, 65.0, 70.0, 58.0]):
        rows.append((1, _day(i), v))
    rows += [(1, _day(30), 50.0), (1, _day(31), 52.0)]
    rows += [(1, _day(40), 55.0), (1, _day(41), 57.0), (1, _day(43), 59.0)]
    rows.append((1, _day(50), None))
    # Home 2: constant residual, so zero spread and nothing above the usual level.
    rows += [(2, _day(i), 5.0) for i in range(10)]
    # Home 3: a leak from its first day on, with equal values on both sides of the median.
    rows += [(3, _day(i), v) for i, v in enumerate([40.0, 41.0, 42.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1.5])]
    # Home 4: only null residuals.
    rows += [(4, _day(i), None) for i in range(4)]
    return rows


def _brute_force(rows, factor=3.0, min_days=3):
    out = []
    homes = sorted({h for h, _, _ in rows})
    for h in homes:
        vals = sorted((d, v) for hh, d, v in rows if hh == h and v is not None)
        if not vals:
            continue
        usual = statistics.median(v for _, v in vals)
        spread = statistics.median(abs(v - usual) for _, v in vals)
        high = [(d, v) for d, v in vals if v > usual + factor * spread]
        runs, cur = [], []
        for d, v in high:
            if cur and d - cur[-1][0] != dt.timedelta(days=1):
                runs.append(cur)
                cur = []
            cur.append((d, v))
        if cur:
            runs.append(cur)
        for r in runs:
            if len(r) >= min_days:
                out += [(h, d, v, usual, spread, r[0][0], len(r)) for d, v in r]
    return sorted(out)


def test_leak_alerts_match_brute_force(spark):
    rows = _rows()
    report = spark.createDataFrame(rows, "home_id long, day date, aggDiffWto_DayW1 double")
    got = sorted(tuple(r) for r in leak_alert_days(report).collect())
    want = _brute_force(rows)
    assert got == want
    assert {r[0] for r in got} == {1, 3}
    assert [r[1] for r in got if r[0] == 1] == [_day(i) for i in range(20, 24)]


def test_leak_alert_run_length_is_a_parameter(spark):
    rows = _rows()
    report = spark.createDataFrame(rows, "home_id long, day date, aggDiffWto_DayW1 double")
    got = sorted(tuple(r) for r in leak_alert_days(report, spread_factor=2.0, min_days=2).collect())
    assert got == _brute_force(rows, factor=2.0, min_days=2)


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_leak_alerts_shuffle_nothing_beyond_the_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    report = daily.daily_report(daily.load_readings(spark, tables))
    assert _exchanges(fleet.leak_alert_days_job(spark, tables)) == _exchanges(report)


_day_rows = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 40),
        st.one_of(st.none(), st.integers(-5, 5), st.integers(40, 60)),
    ),
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_day_rows, min_days=st.integers(1, 4))
def test_leak_alerts_match_brute_force_on_generated_days(spark, rows, min_days):
    rows = [(h, _day(i), None if v is None else float(v)) for h, i, v in rows]
    report = spark.createDataFrame(rows, "home_id long, day date, aggDiffWto_DayW1 double")
    got = sorted(tuple(r) for r in leak_alert_days(report, min_days=min_days).collect())
    assert got == _brute_force(rows, min_days=min_days)


def test_leak_alerts_from_the_stored_report_equal_the_job(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    report_path = os.path.join(scratch, "report")
    daily.write_daily_report(spark, os.path.join(tables, "readings.parquet"), report_path)
    from_table = fleet.leak_alerts_from_report(spark, report_path)
    stored = spark.read.parquet(report_path).select("home_id", "day", "aggDiffWto_DayW1")
    home = stored.filter("aggDiffWto_DayW1 IS NOT NULL").select("home_id").first().home_id
    # A leak made up for the test: four huge residuals on fresh dates after one stored home's history.
    leak = spark.createDataFrame(
        [(home, dt.date(2031, 1, d), 1.0e6) for d in range(1, 5)], "home_id long, day date, aggDiffWto_DayW1 double"
    )
    assert sorted(from_table.collect()) == sorted(fleet.leak_alert_days_job(spark, tables).collect())
    flagged = leak_alert_days(stored.unionByName(leak)).filter("day >= '2031-01-01'")
    assert flagged.count() == 4


def test_leak_alerts_do_not_depend_on_input_partitioning(spark):
    rows = _rows()
    report = spark.createDataFrame(rows, "home_id long, day date, aggDiffWto_DayW1 double")
    want = sorted(tuple(r) for r in leak_alert_days(report).collect())
    for shuffled in (report.repartition(7, "day"), report.repartition(1), report.repartitionByRange(5, "day")):
        assert sorted(tuple(r) for r in leak_alert_days(shuffled).collect()) == want
