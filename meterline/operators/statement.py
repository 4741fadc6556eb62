"""Monthly statements of metered use, and medians of large groups."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.rollup import appliance_total


def with_meter_use(daily: DataFrame, meter: str, use: str) -> DataFrame:
    """Add what a meter counted since the home's last day on which it could be read.

    ``use`` is null if the meter can't be read (not above 0), if no earlier day
    could be, or if the meter went back, since it was then replaced.
    ``<use>_days`` is the number of dates passed since that earlier day.
    """
    before = Window.partitionBy("home_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    readable = F.when(F.col(meter) > 0, F.struct(F.col(meter).alias("meter"), "day"))
    earlier = F.last(readable, ignorenulls=True).over(before)
    counted = F.col(meter) - F.col("_earlier.meter")
    return (
        daily.withColumn("_earlier", earlier)
        .withColumn(use, F.when((F.col(meter) > 0) & (counted >= 0), counted))
        .withColumn(f"{use}_days", F.when(F.col(use).isNotNull(), F.datediff("day", "_earlier.day")))
        .drop("_earlier")
    )


def group_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` for each group; null keys form groups too.

    A group may hold any share of the rows, so its values never meet in one
    task.  They are counted by whole numbers first; only values beside the
    middle, those with the same whole number, are then put in order.
    """
    group = Window.partitionBy(*keys)
    bins = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.floor(value).alias("_bin")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(group.orderBy("_bin"))
    placed = bins.withColumn("_all", F.sum("_n").over(group)).withColumn("_before", upto - F.col("_n"))
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor((F.col("_all") + 2) / 2)
    middle = placed.where((F.col("_before") < upper) & (F.col("_before") + F.col("_n") >= lower)).alias("m")
    values = rows.withColumn("_bin", F.floor(value)).alias("v")
    same = reduce(and_, [F.col(f"v.{k}").eqNullSafe(F.col(f"m.{k}")) for k in [*keys, "_bin"]])
    near = values.join(middle, same).select(*[f"v.{k}" for k in [*keys, "_bin"]], f"v.{value}", "_before", "_all")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy(value))
    return near.withColumn("_rank", rank).where(F.col("_rank").between(lower, upper)).groupBy(*keys).agg(F.avg(value).alias(name))


def household_statements(report: DataFrame, homes: DataFrame) -> DataFrame:
    """One row per home and month with metered energy use.

    ``report`` holds the daily figures of each home.  ``n_days`` are the dates
    that the month's energy uses span, and ``region_energy`` is the median
    energy a day among the homes of the same region in that month.
    """
    used = with_meter_use(with_meter_use(report.where("maxEtot IS NOT NULL"), "maxEtot", "energy"), "maxWtot", "water")
    with_energy = F.col("energy").isNotNull()
    monthly = (
        used.groupBy("home_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.sum("energy_days").alias("n_days"),
            F.sum("energy").alias("energy"),
            F.sum("water").alias("water"),
            F.sum(F.when(with_energy, appliance_total())).alias("appliances"),
        )
        .where(with_energy)
        .join(homes.select("home_id", "region"), "home_id", "left")
        .withColumn("_daily", F.col("energy") / F.col("n_days"))
    )
    medians = group_medians(monthly, ["month", "region"], "_daily", "region_energy").alias("r")
    same = (F.col("h.month") == F.col("r.month")) & F.col("h.region").eqNullSafe(F.col("r.region"))
    columns = ["home_id", "month", "region", "n_days", "energy", "water", "appliances"]
    return monthly.alias("h").join(medians, same).select(*[f"h.{c}" for c in columns], "region_energy")
