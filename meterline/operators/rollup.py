"""Daily aggregates per home, day-over-day meter deltas, appliance series.

A day is a UTC calendar date ``[00:00, 24:00)``.  Every daily figure comes
out of one conditional aggregate keyed by ``(home_id, day)``: full readings
feed the sensor figures, admitted rows feed the water sum.  The aggregate has
a map-side partial step, so even a very busy home-day is combined before the
shuffle.  Deltas look back along a home's days, which are few (one row per
calendar day), so a per-home window over the daily table is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import day_start_s, exact_sum, utc_day
from meterline.operators.arrival import BLOCK
from meterline.operators.lateness import admitted
from meterline.schema import APPLIANCE_METRICS, SECONDS_PER_DAY
from meterline.sources.readings import is_full

def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _meter_max(expr: Column) -> Column:
    """A meter's daily maximum, raised to -1 when lower; null stays null."""
    return F.when(expr.isNotNull(), F.greatest(expr, F.lit(-1))).cast("double")


def full_day_aggs(full: Column) -> list[Column]:
    """Aggregates of the nine sensor figures over rows where ``full`` holds."""

    def on_full(name: str) -> Column:
        return F.when(full, _z(name))

    return [
        F.avg(on_full("th1")).alias("avgTh1"),
        F.avg(on_full("th2")).alias("avgTh2"),
        F.sum(on_full("hvac1")).cast("double").alias("sumHvac1"),
        F.sum(on_full("hvac2")).cast("double").alias("sumHvac2"),
        F.sum(on_full("miac1")).cast("double").alias("sumMiac1"),
        F.sum(on_full("miac2")).cast("double").alias("sumMiac2"),
        _meter_max(F.max(on_full("etot"))).alias("maxEtot"),
        F.sum(on_full("mov1")).cast("double").alias("sumMov1"),
        _meter_max(F.max(on_full("wtot"))).alias("maxWtot"),
    ]


def daily_full_metrics(readings: DataFrame) -> DataFrame:
    """Sensor figures per home and day, over distinct full readings.

    One row per home and day that has at least one full reading.
    """
    return (
        readings.filter(is_full())
        .groupBy("home_id", utc_day().alias("day"))
        .agg(*full_day_aggs(F.lit(True)))
    )


def daily_water(rows: DataFrame) -> DataFrame:
    """``sumW1`` per home and day over the given (admitted or kept) rows."""
    return rows.groupBy("home_id", utc_day().alias("day")).agg(
        exact_sum(F.coalesce(F.col("w1"), F.lit(0.0))).alias("sumW1")
    )


def daily_water_under_watermark(gapped: DataFrame, delay_s: int = SECONDS_PER_DAY) -> DataFrame:
    """``sumW1`` per home and day over the rows that ``lateness.watermark_kept`` keeps, in one scan.

    ``gapped`` comes with its arrival blocks.  Whether a row comes too late for
    its day depends on the latest time before it: in its own block, which one
    window tells, or in earlier blocks, which is the same for the whole block.
    So rows are summed by block and day first, and sums of days that earlier
    blocks had closed are left out.
    """
    day_end = day_start_s(utc_day()) + SECONDS_PER_DAY
    before = Window.partitionBy("home_id", BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    in_time = F.coalesce(day_end > F.max("timeday").over(before) - delay_s, F.lit(True))
    water = F.when(F.col("_in_time"), F.coalesce(F.col("w1"), F.lit(0.0)).cast("decimal(24,6)"))
    sums = (
        gapped.filter(admitted())
        .withColumn("_in_time", in_time)
        .groupBy("home_id", BLOCK, utc_day().alias("day"))
        .agg(F.sum(water).alias("_water"), F.max("timeday").alias("_latest"))
    )
    earlier = Window.partitionBy("home_id").orderBy(BLOCK).rangeBetween(Window.unboundedPreceding, -1)
    still_open = day_start_s("day") + SECONDS_PER_DAY > F.col("_earlier") - delay_s
    return (
        sums.withColumn("_earlier", F.max("_latest").over(earlier))
        .filter(F.col("_water").isNotNull() & F.coalesce(still_open, F.lit(True)))
        .groupBy("home_id", "day")
        .agg(F.sum("_water").cast("double").alias("sumW1"))
    )


def daily_metrics(gapped: DataFrame) -> DataFrame:
    """All ten daily figures in one conditional aggregate.

    One row per home and day with a full reading or an admitted row.  On a
    water-only day the sensor figures are null; on a day without admitted
    rows ``sumW1`` is null.
    """
    full = is_full()
    adm = admitted()
    return (
        gapped.groupBy("home_id", utc_day().alias("day"))
        .agg(
            *full_day_aggs(full),
            exact_sum(F.when(adm, F.coalesce(F.col("w1"), F.lit(0.0)))).alias("sumW1"),
            F.max(full | adm).alias("_keep"),
        )
        .filter("_keep")
        .drop("_keep")
    )


def with_meter_deltas(daily: DataFrame) -> DataFrame:
    """Add ``diffMaxEtot`` and ``diffMaxWtot``.

    Each is the day's meter maximum minus that of the home's latest earlier
    day with full readings (days without them are skipped, not filled), and
    0 on a home's first such day.  A meter replacement shows as a negative
    change.  Null on days without full readings.
    """
    before = Window.partitionBy("home_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    out = daily
    for meter, diff in (("maxEtot", "diffMaxEtot"), ("maxWtot", "diffMaxWtot")):
        prev = F.last(meter, ignorenulls=True).over(before)
        out = out.withColumn(
            diff, F.when(F.col(meter).isNotNull(), F.coalesce(F.col(meter) - prev, F.lit(0.0)))
        )
    return out


def appliance_total() -> Column:
    return sum((F.col(m) for m in APPLIANCE_METRICS[1:]), F.col(APPLIANCE_METRICS[0]))


def appliance_union(daily: DataFrame) -> DataFrame:
    """The four appliance sums stacked into ``(home_id, day, metric, value)``.

    Every row is kept, equal values included: a bag union, not a set union.
    """
    return (
        daily.filter(F.col("sumHvac1").isNotNull())
        .unpivot(["home_id", "day"], APPLIANCE_METRICS, "metric", "value")
    )


def appliance_running_sum(daily: DataFrame) -> DataFrame:
    """Running appliance total in the order sumHvac1, sumHvac2, sumMiac1, sumMiac2.

    The four partial sums are plain column arithmetic on the wide daily row,
    so no window or shuffle is needed; the last one is the day's total.
    """
    cols = []
    acc = None
    for m in APPLIANCE_METRICS:
        acc = F.col(m) if acc is None else acc + F.col(m)
        cols.append(acc.alias(m))
    return (
        daily.filter(F.col("sumHvac1").isNotNull())
        .select("home_id", "day", *cols)
        .unpivot(["home_id", "day"], APPLIANCE_METRICS, "metric", "running_sum")
    )
