"""Messages that say neither which home sent them nor in which order.

Small senders put only a time and sensor values into a message.  Here the source
tells the rest: each home has a folder of text files, ``home_id=<id>``, and a
home's messages follow each other by file name, then line.  Copies can't be told
from readings that are alike, so every message is a reading.

``publish_log_entries`` writes uploaded event logs as such messages,
``ingest_plain_messages`` reads them as a stream, and ``publish_replay`` turns
the readings into the points of all 26 series once the last message is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.plans.ingest import LOG_INGEST_READINGS_SQL
from meterline.plans.publish import METRIC_POINTS_PUBLISH_SQL, POINT_COLUMNS, publish_points
from meterline.schema import READING_COLUMNS
from meterline.session import scratch_path
from meterline.sources.logs import (
    TEXT_POSITION,
    arrival_seq,
    log_entries,
    log_messages,
    numbered_lines,
    rejected_entries,
    rejected_lines,
)
from meterline.sources.messages import classify_messages, sensor_values
from meterline.sources.tables import read_table


def publish_log_entries(lines: DataFrame, homes: DataFrame, messages_out: str, quarantine_out: str) -> None:
    """Write every entry of event logs as a plain message to a new folder; quarantine the other lines.

    Tasks take ranges of the entries in order, so a home with many entries is
    spread over several files whose names keep the order.
    """
    entries = log_entries(lines)
    order = ["home_id", "file_name", "line_no"]
    in_order = log_messages(entries, homes, identified=False).repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.select("home_id", "body").write.partitionBy("home_id").text(messages_out)
    rejected_lines(lines).unionByName(rejected_entries(entries, homes)).write.parquet(quarantine_out)


def plain_message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``(home_id, file_name, split, line)`` of text messages in folders by home."""
    reader = spark.readStream.schema("value string, home_id bigint").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).selectExpr("home_id", *TEXT_POSITION)


def ingest_plain_messages(
    messages: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode each micro-batch into readings that keep their file and line; quarantine what can't be decoded.

    A micro-batch holds whole files and writes its own folders, so one that
    runs again neither loses nor repeats a reading.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        placed = numbered_lines(batch).withColumnsRenamed({"line": "body", "line_no": "seq"})
        known = classify_messages(placed).withColumnRenamed("seq", "line_no")
        place = ["home_id", "file_name", "line_no"]
        readings = known.where("reason IS NULL").select(*place, "timeday", *sensor_values("_p", fill_zero=False))
        readings.write.mode("overwrite").parquet(f"{readings_out}/batch_id={batch_id}")
        rejected = known.where("reason IS NOT NULL").select(*place, "body", "reason")
        rejected.write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.trigger(**trigger).start()


def publish_replay(spark: SparkSession, readings_in: str, store: str) -> None:
    """All 26 series of the readings, the last day included, as a point store by UTC date.

    Arrival order is worked out over all files, so it doesn't matter which
    micro-batch brought a file.
    """
    readings = arrival_seq(spark.read.parquet(readings_in)).withColumn("ts", F.timestamp_seconds("timeday"))
    in_order = scratch_path(spark, "replayed-readings")
    readings.select(*READING_COLUMNS).write.parquet(in_order)
    publish_points(spark, in_order, store)


def replay_logs(spark: SparkSession, lines: DataFrame, homes: DataFrame, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Replay event logs through the whole job under a new folder; return the points stored."""
    publish_log_entries(lines, homes, f"{folder}/messages", f"{folder}/rejected-lines")
    messages = plain_message_stream(spark, f"{folder}/messages", files_per_batch)
    ingest_plain_messages(messages, f"{folder}/readings", f"{folder}/rejected-messages", f"{folder}/checkpoint").awaitTermination()
    publish_replay(spark, f"{folder}/readings", f"{folder}/points")
    return spark.read.parquet(f"{folder}/points").select(*POINT_COLUMNS)


def log_replay_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points of all series that a replay of the uploaded event logs stores."""
    lines, homes = (read_table(spark, tables_dir, name) for name in ("log_lines", "homes"))
    return replay_logs(spark, lines, homes, scratch_path(spark, "log-replay"))


# The replay's points stated in SQL (DuckDB, over ``log_lines`` and ``homes`` views); the tests compare them.
LOG_REPLAY_POINTS_SQL = f"""
WITH readings AS ({LOG_INGEST_READINGS_SQL})
SELECT * FROM ({METRIC_POINTS_PUBLISH_SQL})
"""
