"""Maintain a store that a stream of readings goes on writing to.

The stream only appends its writes to ``points``, by micro-batch
(``streaming.live``).  Upkeep folds them into ``compacted``, which holds one row
per point by UTC date, and deletes points there.  Files are never changed: each
step writes the dates that it touches to a new folder, then adds a version to
``versions``.  A version says which folder holds each date, and up to which
micro-batch the stream's writes are in.  It is one file, so a reader sees either
the old version or the new one, and a step that fails leaves the old one.

Old raw points can be aged out: their dates then hold hourly summaries in
``hourly``, which the same version names.

Readers take the latest version and, on top, what the stream has written since.
Folders that no version in use names can be deleted at any time.  Run one upkeep
at a time; the stream need not stop for it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import utc_date_of_ms
from meterline.operators.store import as_summaries, deleted_per_request, hourly_summaries, is_raw_series, purge_flags
from meterline.sources.tables import clustered, path_exists

POINT = ["home_id", "metric", "timestamp"]
WRITES = "home_id bigint, metric string, timestamp bigint, value double, seq bigint"
SUMMARIES = "home_id bigint, metric string, timestamp bigint, n_points bigint, total double, lowest double, highest double"
VERSIONS = "version bigint, through bigint, date date, folder string, hourly string"


class Version(NamedTuple):
    """The stream's writes up to micro-batch ``through`` lie in these folders, by date.

    ``hourly`` names the folders that hold summaries of aged points.
    """

    number: int
    through: int
    folders: dict[dt.date, str]
    hourly: dict[dt.date, str] = {}


def latest_version(spark: SparkSession, store: str) -> Version:
    if not path_exists(spark, f"{store}/versions"):
        return Version(0, -1, {})
    versions = spark.read.schema(VERSIONS).parquet(f"{store}/versions")
    number = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == number).collect()  # a row per date, and one without
    folders, hourly = ({r.date: r[kind] for r in rows if r[kind] is not None} for kind in ("folder", "hourly"))
    return Version(number, rows[0].through, folders, hourly)


def add_version(spark: SparkSession, store: str, version: Version) -> None:
    dates = [None, *sorted({*version.folders, *version.hourly})]
    rows = [(version.number, version.through, d, version.folders.get(d), version.hourly.get(d)) for d in dates]
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")


def in_folders(folders: dict[dt.date, str]) -> Column:
    """True for rows that lie in their date's folder."""
    dates: dict[str, list[dt.date]] = {}
    for date, folder in folders.items():
        dates.setdefault(folder, []).append(date)
    held = [(F.col("folder") == folder) & F.col("date").isin(days) for folder, days in dates.items()]
    return reduce(or_, held)


def compacted(spark: SparkSession, store: str, version: Version) -> DataFrame:
    """Rows of a version, with their date.

    ``shown`` rows are the store's points.  The others are values of earlier
    readings with the same time; one of them is shown if the stream takes the
    later reading's value back.
    """
    schema = f"{WRITES}, folder string, shown boolean, date date"
    if not version.folders:
        return spark.createDataFrame([], schema).drop("folder")
    return spark.read.schema(schema).parquet(f"{store}/compacted").where(in_folders(version.folders)).drop("folder")


def summarised(spark: SparkSession, store: str, version: Version) -> DataFrame:
    """A version's hourly summaries of aged points, with their date."""
    schema = f"{SUMMARIES}, folder string, date date"
    if not version.hourly:
        return spark.createDataFrame([], schema).drop("folder")
    return spark.read.schema(schema).parquet(f"{store}/hourly").where(in_folders(version.hourly)).drop("folder")


def written_since(spark: SparkSession, store: str, through: int) -> DataFrame:
    """What the stream wrote after a micro-batch; null values take points back."""
    writes = spark.read.schema(f"{WRITES}, batch_id bigint").parquet(f"{store}/points")
    return writes.where(F.col("batch_id") > through).withColumn("date", utc_date_of_ms("timestamp"))


def with_writes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compacted rows after further writes.

    First each reading's own writes resolve to its latest micro-batch; then,
    among readings that share a time, the one with the largest seq is shown.
    Both steps need a point's rows in one place, so rows are dealt out once.
    """
    both = old.drop("shown").withColumn("batch_id", F.lit(-1).cast("long")).unionByName(new).repartition("date", *POINT)
    latest = both.groupBy("date", *POINT, "seq").agg(F.max_by("value", "batch_id").alias("value")).where("value IS NOT NULL")
    return latest.withColumn("shown", F.col("seq") == F.max("seq").over(Window.partitionBy("date", *POINT)))


def replace_dates(
    spark: SparkSession,
    store: str,
    version: Version,
    dates: list[dt.date],
    rows: DataFrame,
    through: int,
    hourly: dict[dt.date, str] | None = None,
) -> None:
    """Add a version in which ``rows`` are all points that the given dates hold.

    Summaries stay as they are unless ``hourly`` names others.
    """
    folder = uuid.uuid4().hex
    clustered(rows, "date", "home_id").write.partitionBy("shown", "date").parquet(f"{store}/compacted/folder={folder}")
    folders = {date: held for date, held in version.folders.items() if date not in dates}
    summaries = version.hourly if hourly is None else hourly
    after = Version(version.number + 1, through, folders | dict.fromkeys(dates, folder), summaries)
    left = compacted(spark, store, after).where(F.col("date").isin(dates)).select("date").distinct().collect()
    add_version(spark, store, after._replace(folders=folders | dict.fromkeys([r.date for r in left], folder)))


def compact_store(spark: SparkSession, store: str) -> None:
    """Fold what the stream has written into one row per point, for the dates that it wrote to."""
    version = latest_version(spark, store)
    last = written_since(spark, store, version.through).agg(F.max("batch_id")).first()[0]
    if last is not None and not path_exists(spark, f"{store}/points/batch_id={last}/_SUCCESS"):
        last -= 1  # the stream is writing it at the moment
    if last is None or last <= version.through:
        return
    new = written_since(spark, store, version.through).where(F.col("batch_id") <= last)
    dates = [r.date for r in new.select("date").distinct().collect()]
    old = compacted(spark, store, version).where(F.col("date").isin(dates))
    replace_dates(spark, store, version, dates, with_writes(old, new), last)


def write_summaries(summaries: DataFrame, store: str, dates: list[dt.date]) -> dict[dt.date, str]:
    """Write the dates' summaries to a new folder; return it for each date."""
    folder = uuid.uuid4().hex
    clustered(summaries, "date", "home_id").write.partitionBy("date").parquet(f"{store}/hourly/folder={folder}")
    return dict.fromkeys(dates, folder)


def purge_streamed_store(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Delete the requested points; return ``(request_id, n_deleted)``, requests without points included.

    Only dates that lose a point are written again.  A point that the stream
    writes afterwards, from readings still to come, is a new one.  An hourly
    summary counts as one point at the start of its hour.
    """
    compact_store(spark, store)
    version = latest_version(spark, store)
    rows, summaries = compacted(spark, store, version), summarised(spark, store, version)
    flagged, flagged_hours = purge_flags(rows, requests), purge_flags(summaries, requests)
    dates, aged = ([r.date for r in df.where("_purged").select("date").distinct().collect()] for df in (flagged, flagged_hours))
    if dates or aged:
        left, left_hours = (
            df.where(F.col("date").isin(days) & ~F.col("_purged")).drop("_purged")
            for df, days in ((flagged, dates), (flagged_hours, aged))
        )
        hourly = version.hourly | (write_summaries(left_hours, store, aged) if aged else {})
        replace_dates(spark, store, version, dates, left, version.through, hourly)
    return deleted_per_request(rows.where("shown").select(*POINT).unionByName(summaries.select(*POINT)), requests)


def stored_points(spark: SparkSession, store: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The store's current points of a range of UTC dates: ``(home_id, metric, timestamp, value)``.

    Only the files of those dates are read, and what the stream has written
    since the last compaction.
    """
    version = latest_version(spark, store)
    rows, new = compacted(spark, store, version), written_since(spark, store, version.through)
    for bound in [F.col("date") >= F.lit(first)] * (first is not None) + [F.col("date") <= F.lit(last)] * (last is not None):
        rows, new = rows.where(bound), new.where(bound)
    if not new.isEmpty():
        rows = with_writes(rows, new)
    return rows.where("shown").select(*POINT, "value")


def age_out(spark: SparkSession, store: str, cutoff: dt.date) -> None:
    """Replace raw points of dates before ``cutoff`` by hourly summaries.

    Dates without such points stay as they are, so a second run changes
    nothing.  One version file takes the points out and puts the summaries in,
    so a run that stops before it can be repeated.  Raw points that the stream
    writes for those dates later join their hour's summary in the next run; one
    that corrects an aged point counts as another.
    """
    compact_store(spark, store)
    version = latest_version(spark, store)
    rows = compacted(spark, store, version).where(F.col("date") < F.lit(cutoff))
    dates = [r.date for r in rows.where(is_raw_series()).select("date").distinct().collect()]
    if not dates:
        return
    held = rows.where(F.col("date").isin(dates))
    earlier = summarised(spark, store, version).where(F.col("date").isin(dates)).drop("date")
    new = as_summaries(held.where(is_raw_series() & F.col("shown")))
    summaries = hourly_summaries(earlier.unionByName(new)).withColumn("date", utc_date_of_ms("timestamp"))
    hourly = version.hourly | write_summaries(summaries, store, dates)
    replace_dates(spark, store, version, dates, held.where(~is_raw_series()), version.through, hourly)


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The whole store for charts: hourly summaries of aged points, and each other point as one of its own."""
    points = as_summaries(stored_points(spark, store))
    return summarised(spark, store, latest_version(spark, store)).drop("date").unionByName(points)
