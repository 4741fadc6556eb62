"""Streaming jobs over landing folders of readings or messages.

Sources are file streams (Parquet landing folders here; any source that
yields the same columns, such as Kafka with a decoded value, fits).  Every
query is checkpointed: its progress, its per-home state and its sink's
commit log live under the checkpoint path, so a stopped job resumes where it
left off without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from meterline.operators.rollup import full_day_aggs
from meterline.schema import READING_SCHEMA, SECONDS_PER_DAY, SENSORS
from meterline.sources.readings import filled_readings, is_full
from meterline.streaming import processors as P
from meterline.streaming import routing

MESSAGE_SCHEMA = "msg_id long, home_id long, seq long, received_at timestamp, redelivered boolean, body string"


def reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(READING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def message_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def text_message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Messages from text files holding one JSON object per line.

    This is the format ``log_to_message_files`` writes: the body itself
    carries ``home_id`` and ``seq``; decoding rejects a body without them.
    Columns match the messages table, with no broker id (``msg_id`` null) and
    the time the line was read.  For bodies that never name their home see
    ``streaming.plain``.
    """
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(folder)
    return lines.select(
        F.lit(None).cast("long").alias("msg_id"),
        F.get_json_object("value", "$.home_id").try_cast("long").alias("home_id"),
        F.get_json_object("value", "$.seq").try_cast("long").alias("seq"),
        F.current_timestamp().alias("received_at"),
        F.lit(False).alias("redelivered"),
        F.col("value").alias("body"),
    )


def _per_home(readings: DataFrame, func, schema: str, sensors: list[str] = SENSORS) -> DataFrame:
    """Run a day-closing function per home.  An absent sensor counts as 0; filled in here, its column stays small in pandas."""
    return (
        filled_readings(readings.select("home_id", "seq", "timeday", *sensors))
        .groupBy("home_id")
        .applyInPandasWithState(func, schema, P.STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.date_from_unix_date(F.col("day_n").cast("int"))).drop("day_n")


ROUTING_COLUMNS = ["home_id", "seq", "timeday", "gap", "admitted", "two_day_late", "ten_day_late"]


def late_routing(readings: DataFrame) -> DataFrame:
    """Gap and feeds per reading; a reading may be re-emitted with a later ``version``."""
    return routing.late_routing(readings)


def final_routing(routed: DataFrame) -> DataFrame:
    """The latest version of each reading's routing, from what ``late_routing`` wrote."""
    cols = [c for c in ROUTING_COLUMNS if c not in ("home_id", "seq")]
    return routed.groupBy("home_id", "seq").agg(
        F.max_by(F.struct(*cols), "version").alias("_r")
    ).select("home_id", "seq", *[F.col(f"_r.{c}").alias(c) for c in cols])


def closed_full_days(readings: DataFrame) -> DataFrame:
    """Daily figures and meter deltas per home-day, once one second past its end."""
    return _with_day(_per_home(readings, P.full_days, P.FULL_DAYS_SCHEMA))


def watermark_readings(readings: DataFrame) -> DataFrame:
    return closed_full_days(readings).select("home_id", "day", *P.FULL_DAY_FIGURES)


def daily_delta(readings: DataFrame) -> DataFrame:
    return closed_full_days(readings).select("home_id", "day", "diffMaxEtot", "diffMaxWtot")


def daily_water(readings: DataFrame) -> DataFrame:
    """Admitted water per home-day, once one day past its end."""
    return _with_day(_per_home(readings, P.water_days, P.WATER_DAYS_SCHEMA, ["w1"])).select("home_id", "day", "sumW1")


def residual_join(readings: DataFrame) -> DataFrame:
    return _with_day(_per_home(readings, P.residual_water, P.RESIDUAL_SCHEMA)).select(
        "home_id", "day", "aggDiffWto_DayW1"
    )


def daily_report(readings: DataFrame) -> DataFrame:
    """The fourteen-figure daily report per home-day, three days past its end."""
    return _with_day(_per_home(readings, P.report_days, P.REPORT_SCHEMA)).select(
        "home_id", "day", *P.REPORT_FIGURES
    )


def watermark_readings_global(readings: DataFrame, delay: str = "1 second") -> DataFrame:
    """Daily figures of full readings with Spark's own event-time watermark.

    The low-latency, all-built-in form: copies are dropped within the
    watermark, a one-day tumbling window aggregates, and each window is
    emitted once when the query's watermark passes its end.  The watermark
    is global to the query, so with many homes a home with a fast clock
    closes other homes' days; ``watermark_readings`` closes days per home.
    """
    full = (
        readings.withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["home_id", "seq"])
        .filter(is_full())
    )
    return (
        full.groupBy("home_id", F.window("ts", "1 day"))
        .agg(*full_day_aggs(F.lit(True)))
        .select("home_id", F.to_date(F.col("window.start")).alias("day"), *P.FULL_DAY_FIGURES)
    )


def tumbling_day_counts(readings: DataFrame) -> DataFrame:
    """Readings per home and UTC day window; copies once, nothing dropped."""
    counts = routing.day_counts(readings)
    start = F.col("day_n") * SECONDS_PER_DAY
    return counts.select(
        "home_id",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + SECONDS_PER_DAY).alias("window_end"),
        "n_rows",
    )


def run_append(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append to a Parquet table; the file sink's log makes output exactly-once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_path)


def run_upserts(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows under its batch id (idempotent on retry).

    Readers keep, per key, the row of the largest batch id.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_upserts(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an upsert folder."""
    df = spark.read.parquet(out_path)
    value_cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("_v")
    ).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# What each stream holds once every row has been consumed, for days that
# closed, stated in SQL (DuckDB, over a ``readings`` view); the tests compare
# them.  Rows are taken per home in seq order, copies once.

_GAPS = """
SELECT *, lag(timeday) OVER (PARTITION BY home_id ORDER BY seq) - timeday AS gap,
       CAST(floor(timeday / 86400) AS BIGINT) AS day_n,
       coalesce(th1, 0) > 0 AS is_full
FROM (SELECT DISTINCT ON (home_id, seq) * FROM readings)
"""

STREAM_LATE_ROUTING_SQL = f"""
SELECT home_id, seq, timeday, gap,
       coalesce(gap <= 172800, false) AS admitted,
       coalesce(gap = 172800, false) AS two_day_late,
       coalesce(gap >= 604800, false) AS ten_day_late
FROM ({_GAPS})
"""

STREAM_TUMBLING_DAY_SQL = """
SELECT home_id, make_timestamp(CAST(floor(timeday / 86400) AS BIGINT) * 86400000000) AS window_start,
       make_timestamp((CAST(floor(timeday / 86400) AS BIGINT) + 1) * 86400000000) AS window_end, count(*) AS n_rows
FROM (SELECT DISTINCT ON (home_id, seq) home_id, seq, timeday FROM readings)
GROUP BY 1, 2, 3
"""


def _closed_full_days_sql(delay_s: int) -> str:
    return f"""
WITH f AS (
    SELECT *, max(timeday) OVER (PARTITION BY home_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM ({_GAPS}) WHERE is_full
),
hm AS (SELECT home_id, max(timeday) AS hwm FROM f GROUP BY home_id),
d AS (
    SELECT home_id, day_n,
           avg(coalesce(th1, 0)) AS avgTh1, avg(coalesce(th2, 0)) AS avgTh2,
           CAST(sum(coalesce(hvac1, 0)) AS DOUBLE) AS sumHvac1, CAST(sum(coalesce(hvac2, 0)) AS DOUBLE) AS sumHvac2,
           CAST(sum(coalesce(miac1, 0)) AS DOUBLE) AS sumMiac1, CAST(sum(coalesce(miac2, 0)) AS DOUBLE) AS sumMiac2,
           CAST(greatest(max(coalesce(etot, 0)), -1) AS DOUBLE) AS maxEtot,
           CAST(sum(coalesce(mov1, 0)) AS DOUBLE) AS sumMov1,
           CAST(greatest(max(coalesce(wtot, 0)), -1) AS DOUBLE) AS maxWtot
    FROM f WHERE hi IS NULL OR hi < (day_n + 1) * 86400 + {delay_s}
    GROUP BY home_id, day_n
)
SELECT d.home_id, DATE '1970-01-01' + CAST(d.day_n AS INTEGER) AS day, avgTh1, avgTh2, sumHvac1, sumHvac2,
       sumMiac1, sumMiac2, maxEtot, sumMov1, maxWtot,
       coalesce(maxEtot - lag(maxEtot) OVER (PARTITION BY d.home_id ORDER BY d.day_n), 0) AS diffMaxEtot,
       coalesce(maxWtot - lag(maxWtot) OVER (PARTITION BY d.home_id ORDER BY d.day_n), 0) AS diffMaxWtot
FROM d JOIN hm USING (home_id)
WHERE (d.day_n + 1) * 86400 + {delay_s} <= hm.hwm
"""


_CLOSED_FULL_DAYS = _closed_full_days_sql(1)

STREAM_WATERMARK_READINGS_SQL = f"""
SELECT home_id, day, avgTh1, avgTh2, sumHvac1, sumHvac2, sumMiac1, sumMiac2, maxEtot, sumMov1, maxWtot
FROM ({_CLOSED_FULL_DAYS})
"""

STREAM_DAILY_DELTA_SQL = f"SELECT home_id, day, diffMaxEtot, diffMaxWtot FROM ({_CLOSED_FULL_DAYS})"

_CLOSED_WATER_DAYS = f"""
WITH a AS (
    SELECT *, max(timeday) OVER (PARTITION BY home_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM ({_GAPS}) WHERE gap <= 172800
),
hm AS (SELECT home_id, max(timeday) AS hwm FROM a GROUP BY home_id)
SELECT a.home_id, DATE '1970-01-01' + CAST(day_n AS INTEGER) AS day,
       CAST(sum(CAST(coalesce(w1, 0) AS DECIMAL(24, 6))) AS DOUBLE) AS sumW1
FROM a JOIN hm USING (home_id)
WHERE (hi IS NULL OR hi < (day_n + 1) * 86400 + 86400) AND (day_n + 1) * 86400 + 86400 <= hm.hwm
GROUP BY a.home_id, day_n
"""

STREAM_DAILY_WATER_SQL = _CLOSED_WATER_DAYS

STREAM_RESIDUAL_JOIN_SQL = f"""
SELECT m.home_id, m.day, m.diffMaxWtot - w.sumW1 AS aggDiffWto_DayW1
FROM ({_CLOSED_FULL_DAYS}) m JOIN ({_CLOSED_WATER_DAYS}) w USING (home_id, day)
"""

STREAM_DAILY_REPORT_SQL = f"""
WITH g AS (
    SELECT *, coalesce(gap <= 172800, false) AS is_admitted,
           max(timeday) OVER (PARTITION BY home_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM ({_GAPS})
),
hm AS (SELECT home_id, max(timeday) AS hwm FROM g GROUP BY home_id),
c AS (SELECT * FROM g WHERE hi IS NULL OR hi < (day_n + 1) * 86400 + 259200),
d AS (
    SELECT home_id, day_n,
        avg(CASE WHEN is_full THEN coalesce(th1, 0) END) AS avgTh1,
        avg(CASE WHEN is_full THEN coalesce(th2, 0) END) AS avgTh2,
        CAST(sum(CASE WHEN is_full THEN coalesce(hvac1, 0) END) AS DOUBLE) AS sumHvac1,
        CAST(sum(CASE WHEN is_full THEN coalesce(hvac2, 0) END) AS DOUBLE) AS sumHvac2,
        CAST(sum(CASE WHEN is_full THEN coalesce(miac1, 0) END) AS DOUBLE) AS sumMiac1,
        CAST(sum(CASE WHEN is_full THEN coalesce(miac2, 0) END) AS DOUBLE) AS sumMiac2,
        CAST(CASE WHEN bool_or(is_full) THEN greatest(max(CASE WHEN is_full THEN coalesce(etot, 0) END), -1) END AS DOUBLE) AS maxEtot,
        CAST(sum(CASE WHEN is_full THEN coalesce(mov1, 0) END) AS DOUBLE) AS sumMov1,
        CAST(sum(CASE WHEN is_admitted THEN CAST(coalesce(w1, 0) AS DECIMAL(24, 6)) END) AS DOUBLE) AS sumW1,
        CAST(CASE WHEN bool_or(is_full) THEN greatest(max(CASE WHEN is_full THEN coalesce(wtot, 0) END), -1) END AS DOUBLE) AS maxWtot
    FROM c GROUP BY home_id, day_n HAVING bool_or(is_full OR is_admitted)
),
k AS (SELECT d.* FROM d JOIN hm USING (home_id) WHERE (d.day_n + 1) * 86400 + 259200 <= hm.hwm),
m AS (
    SELECT *,
        CASE WHEN maxEtot IS NOT NULL THEN coalesce(maxEtot - last_value(maxEtot IGNORE NULLS) OVER (
            PARTITION BY home_id ORDER BY day_n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS diffMaxEtot,
        CASE WHEN maxWtot IS NOT NULL THEN coalesce(maxWtot - last_value(maxWtot IGNORE NULLS) OVER (
            PARTITION BY home_id ORDER BY day_n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS diffMaxWtot
    FROM k
)
SELECT home_id, DATE '1970-01-01' + CAST(day_n AS INTEGER) AS day, avgTh1, avgTh2, sumHvac1, sumHvac2, sumMiac1,
       sumMiac2, maxEtot, sumMov1, sumW1, maxWtot, diffMaxEtot, diffMaxWtot,
       diffMaxWtot - sumW1 AS aggDiffWto_DayW1,
       diffMaxEtot - (sumHvac1 + sumHvac2 + sumMiac1 + sumMiac2) AS aggDayEtot_Hvac_Miac
FROM m
"""
