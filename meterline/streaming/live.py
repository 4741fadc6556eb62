"""Points from a stream of readings, whatever order the readings are received in.

Each micro-batch turns its new readings into points of all 26 series.  A
reading's gap, and which days are closed, follow from its place in ``seq``
order, not from the time of receipt, so the resolved store depends only on the
set of readings.

A store is a folder with these tables:

* ``readings``: every reading received, by micro-batch and group of homes;
* ``points``: every write, by micro-batch.  A later write of the same reading's
  point replaces the earlier one, and a null value takes it back;
* ``progress-0`` and ``progress-1``: what the next micro-batch needs to know of
  each home, written in turn.  It holds the last reading in ``seq`` order, the
  latest event time, and the partial figures of the few days that are open;
* ``work``: steps of the micro-batch at hand.  Reading them back keeps plans
  short, and a lost executor repeats one step only.

Resent copies are dropped on the way here (``streaming.routing``).  Readings that
follow all earlier ones of their home, which is nearly all of them, need only
that progress.  A home with a reading that belongs further back
is worked out again from its stored readings.  A micro-batch that is run again
replaces its own output and starts from the same progress, so nothing is lost
or repeated.  A store therefore belongs to one checkpoint.  ``streaming.upkeep``
reads and maintains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import day_end_ms, day_start_s, seconds_to_ms, utc_day
from meterline.operators.arrival import with_previous, with_running_max_before
from meterline.operators.balance import with_residuals
from meterline.operators.lateness import admitted, ten_days_late, two_days_late
from meterline.operators.rollup import with_meter_deltas
from meterline.operators.series import FULL_READING_SERIES
from meterline.schema import READING_SCHEMA, REPORT_METRICS, SECONDS_PER_DAY
from meterline.sources.readings import distinct_readings, is_full
from meterline.sources.tables import clustered

# A home-day is published once a reading of the home, in seq order, is this far past the day's end.
CLOSE_DELAY_S = 3 * SECONDS_PER_DAY

# Stored readings are laid out by groups of homes, so that working out a few homes again reads few files.
HOME_GROUPS = 64

READING_FIELDS = [f for f in READING_SCHEMA.fields if f.name != "ts"]
COLUMNS = [f.name for f in READING_FIELDS]
STORED_READINGS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_FIELDS) + (
    ", batch_id bigint, home_group int"
)
HOMES = "home_id bigint, last_seq bigint, last_timeday bigint, clock bigint"

# Partial figures of a home-day: a count and sums over full readings, meter maxima, and admitted water.
SUMS = ["n_full", "th1", "th2", "hvac1", "hvac2", "miac1", "miac2", "mov1"]
MAXIMA = ["etot", "wtot"]
WATER_TYPE = "decimal(24,6)"
DAYS = (
    "home_id bigint, day date, "
    + ", ".join(f"{c} bigint" for c in SUMS + MAXIMA)
    + f", water {WATER_TYPE}, published boolean"
)

WATER_SERIES = ["w1", "twoDaysLateStreamW1", "tenDaysLateStreamW1"]


def read_progress(spark: SparkSession, store: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """What the micro-batch before this one left: one row per home, and its days."""
    if batch_id == 0:
        return spark.createDataFrame([], HOMES), spark.createDataFrame([], DAYS)
    folder = f"{store}/progress-{(batch_id - 1) % 2}"
    return spark.read.schema(HOMES).parquet(f"{folder}/homes"), spark.read.schema(DAYS).parquet(f"{folder}/days")


def store_readings(readings: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's readings, copies once; return all stored readings."""
    grouped = distinct_readings(readings.select(*COLUMNS)).withColumn(
        "home_group", F.pmod("home_id", F.lit(HOME_GROUPS)).cast("int")
    )
    clustered(grouped, "home_group", "home_id", "seq").write.mode("overwrite").partitionBy("home_group").parquet(
        f"{store}/readings/batch_id={batch_id}"
    )
    return readings.sparkSession.read.schema(STORED_READINGS).parquet(f"{store}/readings")


def staged(df: DataFrame, store: str, step: str) -> DataFrame:
    """The same rows, written and read back."""
    path = f"{store}/work/{step}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def touched_readings(stored: DataFrame, homes: DataFrame, batch_id: int) -> DataFrame:
    """A micro-batch's new readings and the earlier ones that they need beside them.

    Adds ``is_new``, ``again`` (the home is worked out again from its first
    reading) and ``clock``, the reading's time.  A home that goes on from its
    progress has one further row, ``carried``, for its last reading; its clock is
    the home's latest time.
    """
    received = stored.where(F.col("batch_id") == batch_id)
    behind = received.join(homes, "home_id").where("seq <= last_seq").select("home_id", "home_group").distinct()
    groups = [r.home_group for r in behind.select("home_group").distinct().collect()]  # at most HOME_GROUPS
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col("home_group").isin(groups)).join(
        behind.select("home_id"), "home_id", "left_semi"
    )
    new = received.join(earlier.select("home_id", "seq"), ["home_id", "seq"], "left_anti").select(*COLUMNS)
    touched = (
        new.groupBy("home_id")
        .agg(F.min("seq").alias("_first"))
        .join(homes, "home_id", "left")
        .withColumn("again", F.coalesce(F.col("_first") < F.col("last_seq"), F.lit(False)))
    )
    known = distinct_readings(earlier.select(*COLUMNS)).join(
        touched.where("again").select("home_id"), "home_id", "left_semi"
    )
    carried = touched.where("NOT again AND last_seq IS NOT NULL").select(
        "home_id", F.col("last_seq").alias("seq"), F.col("last_timeday").alias("timeday"), "clock"
    )
    return (
        new.withColumn("is_new", F.lit(True))
        .unionByName(known.withColumn("is_new", F.lit(False)))
        .withColumn("clock", F.col("timeday"))
        .withColumn("carried", F.lit(False))
        .unionByName(
            carried.withColumn("is_new", F.lit(False)).withColumn("carried", F.lit(True)), allowMissingColumns=True
        )
        .join(touched.select("home_id", "again"), "home_id")
    )


def placed_readings(touched: DataFrame) -> DataFrame:
    """Readings with what their place in ``seq`` order tells.

    Adds ``gap``, ``after_new`` (the reading before it is new, so its gap has
    changed) and ``counts`` (its day was still open).
    """
    here = touched.withColumn("_here", F.struct("timeday", "is_new"))
    placed = with_running_max_before(with_previous(here, "_here", "_before", keep_block=True), "clock", "_latest")
    day_end = day_start_s(utc_day()) + SECONDS_PER_DAY
    return (
        placed.withColumn("gap", F.col("_before.timeday") - F.col("timeday"))
        .withColumn("after_new", F.coalesce(F.col("_before.is_new"), F.lit(False)))
        .withColumn("counts", F.coalesce(F.col("_latest") < day_end + CLOSE_DELAY_S, F.lit(True)))
        .drop("_here", "_before", "_latest")
    )


def reading_points(placed: DataFrame) -> DataFrame:
    """Points of new readings, and the water points of those whose gap has changed."""
    w1 = F.coalesce(F.col("w1"), F.lit(0.0))
    values: dict[str, Column] = {
        s: F.when(F.col("is_new") & is_full(), F.coalesce(F.col(s), F.lit(0)).cast("double")) for s in FULL_READING_SERIES
    }
    values |= dict(zip(WATER_SERIES, [F.when(rule, w1) for rule in (admitted(), two_days_late(), ten_days_late())]))
    wide = placed.where("NOT carried AND (is_new OR after_new)").select(
        "home_id", seconds_to_ms("timeday").alias("timestamp"), "seq", "is_new", *[v.alias(s) for s, v in values.items()]
    )
    long = wide.unpivot(["home_id", "timestamp", "seq", "is_new"], list(values), "metric", "value")
    taken_back = ~F.col("is_new") & F.col("metric").isin(WATER_SERIES)
    return long.where(F.col("value").isNotNull() | taken_back).select("home_id", "metric", "timestamp", "value", "seq")


def day_figures(placed: DataFrame, days: DataFrame) -> DataFrame:
    """Partial figures of the touched homes' days, those carried over included.

    Adds ``again``.  Of a home that is worked out again, days that no reading
    counts for any more keep a row without figures.
    """
    full = F.col("counts") & is_full()
    figures = [F.sum(F.when(full, F.lit(1))).alias("n_full")]
    figures += [F.sum(F.when(full, F.coalesce(F.col(c), F.lit(0)))).alias(c) for c in SUMS[1:]]
    figures += [F.max(F.when(full, F.coalesce(F.col(c), F.lit(0)))).alias(c) for c in MAXIMA]
    water = F.when(F.col("counts") & admitted(), F.coalesce(F.col("w1"), F.lit(0.0)).cast(WATER_TYPE))
    added = (
        placed.where("NOT carried")
        .where(F.col("again") | (F.col("counts") & (is_full() | admitted())))
        .groupBy("home_id", "again", utc_day().alias("day"))
        .agg(*figures, F.sum(water).cast(WATER_TYPE).alias("water"))
        .withColumn("published", F.lit(False))
    )
    going_on = placed.where("carried").select("home_id", "again")
    return (
        added.unionByName(days.join(going_on, "home_id"))
        .groupBy("home_id", "again", "day")
        .agg(
            *[F.sum(c).alias(c) for c in SUMS],
            *[F.max(c).alias(c) for c in MAXIMA],
            F.sum("water").cast(WATER_TYPE).alias("water"),
            F.max("published").alias("published"),
        )
    )


def closed(clock: str = "clock") -> Column:
    return day_start_s("day") + SECONDS_PER_DAY + CLOSE_DELAY_S <= F.col(clock)


def day_points(figures: DataFrame) -> DataFrame:
    """The fourteen daily figures of days that closed, as points at the next UTC midnight."""
    daily = figures.where(closed()).select(
        "home_id",
        "day",
        "again",
        "published",
        (F.col("th1") / F.col("n_full")).alias("avgTh1"),
        (F.col("th2") / F.col("n_full")).alias("avgTh2"),
        F.col("hvac1").cast("double").alias("sumHvac1"),
        F.col("hvac2").cast("double").alias("sumHvac2"),
        F.col("miac1").cast("double").alias("sumMiac1"),
        F.col("miac2").cast("double").alias("sumMiac2"),
        F.when(F.col("etot").isNotNull(), F.greatest("etot", F.lit(-1))).cast("double").alias("maxEtot"),
        F.col("mov1").cast("double").alias("sumMov1"),
        F.when(F.col("wtot").isNotNull(), F.greatest("wtot", F.lit(-1))).cast("double").alias("maxWtot"),
        F.col("water").cast("double").alias("sumW1"),
    )
    report = with_residuals(with_meter_deltas(daily)).where("NOT published")
    long = report.select("home_id", "again", day_end_ms("day").alias("timestamp"), *REPORT_METRICS).unpivot(
        ["home_id", "again", "timestamp"], REPORT_METRICS, "metric", "value"
    )
    return long.where("value IS NOT NULL OR again").select(
        "home_id", "metric", "timestamp", "value", F.lit(0).cast("long").alias("seq")
    )


def write_progress(store: str, batch_id: int, homes: DataFrame, days: DataFrame) -> None:
    folder = f"{store}/progress-{batch_id % 2}"
    homes.write.mode("overwrite").parquet(f"{folder}/homes")
    days.write.mode("overwrite").parquet(f"{folder}/days")


def publish_batch(readings: DataFrame, batch_id: int, store: str, daily: bool = True) -> None:
    """Add one micro-batch of readings to a store; ``daily`` adds the daily figures of closed days."""
    homes, days = read_progress(readings.sparkSession, store, batch_id)
    touched = touched_readings(store_readings(readings, store, batch_id), homes, batch_id)
    placed = staged(placed_readings(staged(touched, store, "touched")), store, "placed")
    heads = placed.groupBy("home_id").agg(
        F.max("seq").alias("last_seq"), F.max_by("timeday", "seq").alias("last_timeday"), F.max("clock").alias("clock")
    )
    points = reading_points(placed)
    left = days
    if daily:
        figures = staged(day_figures(placed, days).join(heads.select("home_id", "clock"), "home_id"), store, "figures")
        points = points.unionByName(day_points(figures))
        # The latest closed full day stays, for the meter changes of the day after it.
        last_full = figures.where(closed() & F.col("n_full").isNotNull()).groupBy("home_id").agg(F.max("day").alias("_last"))
        kept = figures.join(last_full, "home_id", "left").where(~closed() | (F.col("day") == F.col("_last")))
        left = days.join(heads, "home_id", "left_anti").unionByName(
            kept.withColumn("published", closed()).select(*days.columns)
        )
    points.write.mode("overwrite").parquet(f"{store}/points/batch_id={batch_id}")
    write_progress(store, batch_id, homes.join(heads, "home_id", "left_anti").unionByName(heads), left)
