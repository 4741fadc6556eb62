"""Uploaded event-log files: one ``"<wall time>":{<fields>}`` entry per line.

A file is a JSON-looking object that is not valid JSON (a comma may be
missing mid-file and one trails the last entry), so it is read as text, one
row per line, and each line is parsed on its own.  Lines keep their file
name and 1-based line number; a home's arrival order is file name, then
line number.  Times are the home's wall clock at a fixed UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import utc_day
from meterline.functions.timeparse import local_wall_time_to_epoch
from meterline.schema import SENSORS
from meterline.sources.messages import has_bad_sensor, sensor_values, with_parsed_body

HOME_IN_FILE_NAME = r"home_id=([0-9]+)"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of text files from 1, however the files are split among tasks.

    ``lines`` has file_name, split (where the line's stretch of the file
    begins) and line, as ``TEXT_POSITION`` selects them from a text source.  A
    task reads its stretches from top to bottom, so row ids count lines within
    a stretch, and the line counts of earlier stretches give the rest.
    """
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("file_name", "split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    numbered = rows.join(splits.select("file_name", "split", shift.alias("_shift")), ["file_name", "split"])
    return numbered.withColumn("line_no", F.col("_row") + F.col("_shift")).drop("split", "_row", "_shift")


TEXT_POSITION = ["_metadata.file_path AS file_name", "_metadata.file_block_start AS split", "value AS line"]


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` from raw log files; a large file is read by many tasks."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    return numbered_lines(lines.selectExpr(*TEXT_POSITION)).select("file_name", "line_no", "line")


# A line, before cleaning, that is blank or a lone brace once one trailing
# carriage return, surrounding white space and one trailing comma are gone.
SKIP_PATTERN = r"^\s*[{}]?,?\s*$"
# A line that, after the same cleaning, reads "TIME":{BODY} with TIME free
# of quotes: group 1 is TIME, group 2 the body from its first { to the final }.
ENTRY_PATTERN = r'(?s)^\s*"([^"]*)":(\{.*\}),?\s*$'


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: entry, skipped (braces, blank) or rejected.

    Adds ``kind`` ('entry', 'skip', 'reject'), ``home_id``, ``wall_time``
    and ``body``.  Cleaning and splitting are folded into two patterns
    matched against the raw line, so no intermediate string is built.
    """
    line = F.col("line")
    is_entry = line.rlike(ENTRY_PATTERN)
    kind = (
        F.when(line.rlike(SKIP_PATTERN), F.lit("skip"))
        .when(is_entry, F.lit("entry"))
        .otherwise(F.lit("reject"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        F.regexp_extract("file_name", HOME_IN_FILE_NAME, 1).try_cast("long").alias("home_id"),
        F.when(is_entry, F.regexp_extract(line, ENTRY_PATTERN, 1)).alias("wall_time"),
        F.when(is_entry, F.regexp_extract(line, ENTRY_PATTERN, 2)).alias("body"),
    )


def log_entries(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, home_id, wall_time, body)`` of accepted entries."""
    return scan_log_lines(lines).filter(F.col("kind") == "entry").select(
        "file_name", "line_no", "home_id", "wall_time", "body"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return (
        scan_log_lines(lines)
        .filter(F.col("kind") == "reject")
        .select("file_name", "line_no", "line", F.lit("not a time-and-body entry").alias("reason"))
    )


def entry_times(entries: DataFrame, homes: DataFrame) -> DataFrame:
    """Entries with ``timeday``: wall time at the home's offset, as epoch seconds.

    Null when the text is not a valid date-time or the home is unknown.
    ``homes`` has one row per home; Spark broadcasts it when its measured
    size is small and shuffles otherwise.
    """
    offsets = homes.select("home_id", "utc_offset_s")
    return entries.join(offsets, "home_id", "left").withColumn(
        "timeday", local_wall_time_to_epoch("wall_time", "utc_offset_s")
    )


def arrival_seq(entries: DataFrame) -> DataFrame:
    """Add ``seq``: strictly increasing by file name, then line number, per home.

    ``seq`` = line number plus the line counts of the home's earlier files.
    The per-file table has one row per file, so its per-home window is small;
    the result does not depend on how files are split among tasks.
    """
    files = entries.select("home_id", "file_name", "line_no").groupBy("home_id", "file_name").agg(
        F.max("line_no").alias("_n")
    )
    before = Window.partitionBy("home_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        "home_id", "file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return entries.join(offsets, ["home_id", "file_name"], "inner").withColumn(
        "seq", F.col("_offset") + F.col("line_no")
    ).drop("_offset")


def classify_entries(entries: DataFrame, homes: DataFrame) -> DataFrame:
    """Timed entries with the parsed body ``_p`` and a ``reason`` when rejected."""
    parsed = with_parsed_body(entry_times(entries, homes), F.col("body"))
    reason = (
        F.when(F.col("utc_offset_s").isNull(), F.lit("home not in homes"))
        .when(F.col("timeday").isNull(), F.lit("invalid wall time"))
        .when(F.col("_p").isNull(), F.lit("body is not a JSON object"))
        .when(has_bad_sensor("_p"), F.lit("a sensor is not a number in range"))
    )
    return parsed.withColumn("reason", reason)


def log_readings(entries: DataFrame, homes: DataFrame) -> DataFrame:
    """Typed readings from log entries, one per entry, in arrival order.

    Columns: ``home_id, file_name, line_no, seq`` and the reading columns.
    Entries repeating a time stay separate; sparse entries keep ``w1`` and
    read 0 elsewhere.  ``seq`` is assigned before bodies are parsed, so the
    per-file line counts come from a narrow projection of the entries.
    """
    ok = classify_entries(arrival_seq(entries), homes).filter(F.col("reason").isNull())
    return ok.select(
        "home_id",
        "file_name",
        "line_no",
        "seq",
        "timeday",
        F.timestamp_seconds("timeday").alias("ts"),
        *sensor_values("_p", fill_zero=True),
    )


def rejected_entries(entries: DataFrame, homes: DataFrame) -> DataFrame:
    return (
        classify_entries(entries, homes)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", F.col("body").alias("line"), "reason")
    )


def log_messages(entries: DataFrame, homes: DataFrame, identified: bool = True) -> DataFrame:
    """One flat JSON message per accepted entry: ``(home_id, file_name, line_no, body)``.

    The body holds ``timeday`` as a quoted string of epoch seconds and exactly
    the sensor fields present in the entry, with their numbers as written:
    absent fields stay absent, so sparse late entries stay sparse.  An
    ``identified`` body also holds ``home_id`` and ``seq`` (arrival order).
    """
    ok = classify_entries(arrival_seq(entries), homes).filter(F.col("reason").isNull())
    sensors = [F.concat(F.lit(f',"{s}":'), F.col(f"_p.{s}")) for s in SENSORS]
    key = F.format_string(',"home_id":%d,"seq":%d', "home_id", "seq") if identified else F.lit("")
    body = F.concat(
        F.format_string('{"timeday":"%d"', "timeday"),
        key,
        F.concat_ws("", *sensors),  # leaves absent sensors out
        F.lit("}"),
    )
    return ok.select("home_id", "file_name", "line_no", body.alias("body"))


def readings_partition_date():
    return utc_day("timeday").alias("date")
