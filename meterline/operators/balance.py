"""Balances: metered use that no known consumer accounts for.

The energy residual is the meter's day-over-day delta minus the four
appliance sums; the water residual is the water meter's delta minus the
admitted water use, a leak signal.  Both are row arithmetic on the wide
daily table, which already has one row per home and day: the per-day
equi-join of the series happens inside the single daily aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.rollup import appliance_total
from meterline.schema import APPLIANCE_METRICS


def with_residuals(daily: DataFrame) -> DataFrame:
    """Add ``aggDiffWto_DayW1`` and ``aggDayEtot_Hvac_Miac`` (null if an input is)."""
    return daily.withColumn(
        "aggDiffWto_DayW1", F.col("diffMaxWtot") - F.col("sumW1")
    ).withColumn("aggDayEtot_Hvac_Miac", F.col("diffMaxEtot") - appliance_total())


def residual_asof(running: DataFrame, deltas: DataFrame) -> DataFrame:
    """Subtract each running appliance sum from the latest meter delta seen.

    ``running``: ``(home_id, day, metric, running_sum)``; ``deltas``:
    ``(home_id, day, diffMaxEtot)``, possibly with days missing.  For each
    running row, ``latest`` is the home's delta on the same day or, failing
    that, on its latest earlier day; ``value = latest - running_sum``, or
    ``running_sum`` when the home has no delta yet.  An as-of join written as
    a union and a forward fill along the home's days (deltas sort first
    within a day), so no pairs are formed.
    """
    r = running.select(
        "home_id", "day", "metric", "running_sum", F.lit(None).cast("double").alias("_delta"), F.lit(1).alias("_k")
    )
    d = deltas.select(
        "home_id",
        "day",
        F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("double").alias("running_sum"),
        F.col("diffMaxEtot").alias("_delta"),
        F.lit(0).alias("_k"),
    )
    w = (
        Window.partitionBy("home_id")
        .orderBy("day", "_k", "metric")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.last("_delta", ignorenulls=True).over(w)
    return (
        r.unionByName(d)
        .withColumn("_latest", latest)
        .filter(F.col("_k") == 1)
        .select(
            "home_id",
            "day",
            "metric",
            F.coalesce(F.col("_latest") - F.col("running_sum"), F.col("running_sum")).alias("value"),
        )
    )


def residual_asof_daily(daily: DataFrame, keep_delta: Column) -> DataFrame:
    """The as-of energy residual from one wide daily table.

    Same result as ``residual_asof(appliance_running_sum(daily), deltas)``
    where ``deltas`` are the rows of ``daily`` on which ``keep_delta`` holds,
    but computed in one pass: the latest kept delta is carried forward along
    the home's days by a single window, and the four running sums are
    column arithmetic, so the daily table is read once.
    """
    upto = Window.partitionBy("home_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(keep_delta, F.col("diffMaxEtot")), ignorenulls=True).over(upto)
    running = []
    acc = None
    for m in APPLIANCE_METRICS:
        acc = F.col(m) if acc is None else acc + F.col(m)
        running.append(acc.alias(m))
    wide = daily.filter(F.col("sumHvac1").isNotNull()).select("home_id", "day", latest.alias("_latest"), *running)
    return wide.unpivot(["home_id", "day", "_latest"], APPLIANCE_METRICS, "metric", "running_sum").select(
        "home_id",
        "day",
        "metric",
        F.coalesce(F.col("_latest") - F.col("running_sum"), F.col("running_sum")).alias("value"),
    )
