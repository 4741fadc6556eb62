"""Continuous ingest and publishing: queue messages to readings and points.

* ``ingest_messages``: decode each micro-batch, drop readings already in the
  readings table (a redelivery or resend may come in a later batch than its
  first copy), append the rest partitioned by UTC date, and quarantine
  invalid messages.  The readings table itself is the de-duplication state:
  only the date partitions the batch touches are read, so the check stays
  proportional to the batch.
* ``publish_points``: all 26 series, the daily figures once their day closes
  (three days after it ends).
* ``publish_raw_points``: raw series and both late feeds only.

``streaming.live`` says how points are worked out and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.columns import utc_day
from meterline.operators.series import FULL_READING_SERIES
from meterline.operators.delivery import Transport, deliver_payloads
from meterline.operators.store import put_payload_column
from meterline.schema import READING_COLUMNS, REPORT_METRICS
from meterline.sources.messages import classify_messages, decode_messages, rejected_messages, sensor_values
from meterline.plans.ingest import MESSAGE_DECODE_BATCH_SQL
from meterline.plans.publish import METRIC_POINTS_PUBLISH_SQL
from meterline.plans.store import STORE_PURGE_METRICS_SQL
from meterline.sources.tables import clustered, path_exists
from meterline.streaming.jobs import STREAM_DAILY_REPORT_SQL
from meterline.streaming.live import publish_batch
from meterline.streaming.routing import first_copies


def _existing_keys(spark: SparkSession, path: str, dates: list) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("date").isin(dates)).select("date", "home_id", "seq")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def ingest_messages(
    messages: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode a message stream into the readings table, exactly once per reading."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_messages(batch).withColumn("date", utc_day()).persist()
        dates = [r.date for r in decoded.select("date").distinct().collect()]
        existing = _existing_keys(spark, readings_out, dates) if dates else None
        fresh = decoded if existing is None else decoded.join(existing, ["date", "home_id", "seq"], "left_anti")
        # Each date's readings go to few files, which the next micro-batches read again.
        clustered(fresh, "date", "home_id", "seq").write.mode("append").partitionBy("date").parquet(readings_out)
        decoded.unpersist()
        rejected_messages(batch).write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def quarantine_messages(
    messages: DataFrame, quarantine_out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the messages that cannot be decoded, with their reason, per micro-batch.

    Runs beside the point queries on the same source; each batch replaces its
    own folder, so a re-run batch does not repeat rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_messages(batch).write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Valid messages as readings, copies included."""
    ok = classify_messages(messages).filter(F.col("reason").isNull())
    return ok.select(
        "home_id", "seq", "timeday", F.timestamp_seconds("timeday").alias("ts"), *sensor_values("_p", fill_zero=False)
    ).select(*READING_COLUMNS)


def publish_points(readings: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """All 26 series of a stream of readings, as points of a store."""
    return _publish(readings, store, checkpoint, available_now, daily=True)


def publish_raw_points(
    readings: DataFrame, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Raw series and both late feeds only, the moment each reading is received."""
    return _publish(readings, store, checkpoint, available_now, daily=False)


def _publish(readings: DataFrame, store: str, checkpoint: str, available_now: bool, daily: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, store, daily)

    # Without this, a copy would look like a reading received late, and its home would be read back.
    new = first_copies(readings)
    writer = new.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def point_stream(spark: SparkSession, store: str) -> DataFrame:
    """The points that a publishing job writes, as a stream (for delivery elsewhere)."""
    schema = "home_id long, metric string, timestamp long, value double, seq long, batch_id long"
    return spark.readStream.schema(schema).parquet(f"{store}/points").where("value IS NOT NULL")


def deliver_stream(
    points: DataFrame, transport: Transport, checkpoint: str, batch_size: int = 500, available_now: bool = True
) -> StreamingQuery:
    """Send each micro-batch's points to a remote store from the executors.

    A micro-batch that is re-run after a failure sends its points again; the
    receiving store treats a repeated point as the same write.
    """

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        deliver_payloads(batch.select(put_payload_column().alias("payload")), transport, batch_size=batch_size)

    writer = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send_batch)
    return _trigger(writer, available_now).start()


def ingested_readings(spark: SparkSession, readings_out: str) -> DataFrame:
    return spark.read.parquet(readings_out).select(*READING_COLUMNS)


# What the point store holds once every message has been consumed, stated in
# SQL (DuckDB, over a ``messages`` view); the tests compare them.  Decoded
# readings stand in for the ``readings`` view of the batch statements.
_RAW_AND_LATE = ", ".join(
    f"'{m}'" for m in [*FULL_READING_SERIES, "w1", "twoDaysLateStreamW1", "tenDaysLateStreamW1"]
)
STREAM_RAW_POINTS_SQL = f"""
WITH readings AS ({MESSAGE_DECODE_BATCH_SQL})
SELECT * FROM ({METRIC_POINTS_PUBLISH_SQL}) WHERE metric IN ({_RAW_AND_LATE})
"""
_DAILY_POINTS = " UNION ALL ".join(
    f"SELECT home_id, '{m}' AS metric, (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000 AS timestamp, "
    f"{m} AS value FROM d WHERE {m} IS NOT NULL"
    for m in REPORT_METRICS
)
METRIC_STREAM_STORE_SQL = f"""
WITH readings AS ({MESSAGE_DECODE_BATCH_SQL}),
d AS ({STREAM_DAILY_REPORT_SQL})
SELECT * FROM ({METRIC_POINTS_PUBLISH_SQL}) WHERE metric IN ({_RAW_AND_LATE})
UNION ALL {_DAILY_POINTS}
"""

# The same store after all purge requests.
STREAMED_STORE_UPKEEP_SQL = f"""
WITH points AS (SELECT *, 0 AS seq FROM ({METRIC_STREAM_STORE_SQL}))
SELECT home_id, metric, timestamp, value FROM ({STORE_PURGE_METRICS_SQL})
"""
