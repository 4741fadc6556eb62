"""Ingest jobs: event-log files and queue messages into readings.

Each job has a query form ``(spark, tables_dir) -> DataFrame`` and a writer
that stores the result as partitioned Parquet with a quarantine table of
rejected input next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.logs import (
    entry_times,
    log_entries,
    log_messages,
    log_readings,
    readings_partition_date,
    rejected_entries,
    rejected_lines,
)
from meterline.sources.messages import decode_messages, rejected_messages
from meterline.sources.tables import clustered, read_table


def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def event_log_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_entries(_log_lines(spark, tables_dir))


def time_parse_epoch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = log_entries(_log_lines(spark, tables_dir))
    return entry_times(entries, read_table(spark, tables_dir, "homes")).select(
        "file_name", "line_no", "wall_time", "timeday"
    )


def log_ingest_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = log_entries(_log_lines(spark, tables_dir))
    return log_readings(entries, read_table(spark, tables_dir, "homes"))


def log_to_message_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = log_entries(_log_lines(spark, tables_dir))
    return log_messages(entries, read_table(spark, tables_dir, "homes"))


def message_decode_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, tables_dir, "messages"))


def ingest_log_lines(lines: DataFrame, homes: DataFrame, readings_out: str, quarantine_out: str) -> None:
    """Store readings from log lines partitioned by UTC date, and quarantine the rest.

    The quarantine holds lines that are not entries and entries that cannot
    be read (unknown home, bad time, body not a JSON object), each with file
    name, line number and reason.
    """
    entries = log_entries(lines)
    readings = log_readings(entries, homes).withColumn("date", readings_partition_date())
    clustered(readings, "date", "home_id").write.mode("overwrite").partitionBy("date").parquet(readings_out)
    rejected_lines(lines).unionByName(rejected_entries(entries, homes)).write.mode("overwrite").parquet(
        quarantine_out
    )


def publish_log_messages(lines: DataFrame, homes: DataFrame, messages_out: str, quarantine_out: str) -> None:
    """Write one JSON message per accepted entry as text, one object per line."""
    entries = log_entries(lines)
    log_messages(entries, homes).select("body").write.mode("overwrite").text(messages_out)
    rejected_lines(lines).unionByName(rejected_entries(entries, homes)).write.mode("overwrite").parquet(
        quarantine_out
    )


def decode_message_table(messages: DataFrame, readings_out: str, quarantine_out: str) -> None:
    """Decode a batch of messages into a readings table and a quarantine table."""
    readings = decode_messages(messages).withColumn("date", readings_partition_date())
    clustered(readings, "date", "home_id").write.mode("overwrite").partitionBy("date").parquet(readings_out)
    rejected_messages(messages).write.mode("overwrite").parquet(quarantine_out)


# The results of the jobs above stated in SQL (DuckDB, over ``log_lines``, ``homes`` and ``messages`` views); the tests compare them.

_ENTRY_RE = r'^"([^"]*)":(\{.*\})$'

# Accepted event-log entries split into wall time and body.
EVENT_LOG_ENTRIES_SQL = rf"""
WITH c AS (
    SELECT file_name, line_no,
           regexp_replace(regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g'), ',$', '') AS c
    FROM log_lines
)
SELECT file_name, line_no,
       TRY_CAST(regexp_extract(file_name, 'home_id=([0-9]+)', 1) AS BIGINT) AS home_id,
       regexp_extract(c, '{_ENTRY_RE}', 1) AS wall_time,
       regexp_extract(c, '{_ENTRY_RE}', 2) AS body
FROM c
WHERE c NOT IN ('', '{{', '}}') AND regexp_matches(c, '{_ENTRY_RE}')
"""

_WALL_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})$"

# Entries with the wall time converted to epoch seconds at the home's offset.
TIME_PARSE_EPOCH_SQL = rf"""
WITH e AS ({EVENT_LOG_ENTRIES_SQL}),
p AS (
    SELECT e.*, h.utc_offset_s,
           regexp_matches(wall_time, '{_WALL_RE}') AS ok,
           CAST(regexp_extract(wall_time, '{_WALL_RE}', 1) AS INTEGER) AS y,
           CAST(regexp_extract(wall_time, '{_WALL_RE}', 2) AS INTEGER) AS mo,
           CAST(regexp_extract(wall_time, '{_WALL_RE}', 3) AS INTEGER) AS d,
           CAST(regexp_extract(wall_time, '{_WALL_RE}', 4) AS INTEGER) AS hh,
           CAST(regexp_extract(wall_time, '{_WALL_RE}', 5) AS INTEGER) AS mi,
           CAST(regexp_extract(wall_time, '{_WALL_RE}', 6) AS INTEGER) AS ss
    FROM e LEFT JOIN homes h USING (home_id)
),
q AS (
    SELECT *, CASE WHEN ok THEN CAST(try_strptime(printf('%04d-%02d-%02d', y, mo, d), '%Y-%m-%d') AS DATE) END AS dt
    FROM p
)
SELECT file_name, line_no, wall_time,
       CASE WHEN dt IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
            THEN CAST(dt - DATE '1970-01-01' AS BIGINT) * 86400 + hh * 3600 + mi * 60 + ss - utc_offset_s END AS timeday
FROM q
"""

_SENSOR_DOUBLE = "CAST(json_extract({b}, '$.{s}') AS DOUBLE)"


def _sensor_sql(b: str, fill_zero: bool) -> str:
    types = {"th1": "INTEGER", "th2": "INTEGER", "hvac1": "INTEGER", "hvac2": "INTEGER", "miac1": "INTEGER",
             "miac2": "INTEGER", "etot": "BIGINT", "mov1": "INTEGER", "w1": "DOUBLE", "wtot": "BIGINT"}
    cols = []
    for s, t in types.items():
        v = f"CAST(trunc({_SENSOR_DOUBLE.format(b=b, s=s)}) AS {t})" if t != "DOUBLE" else _SENSOR_DOUBLE.format(b=b, s=s)
        cols.append(f"coalesce({v}, 0) AS {s}" if fill_zero else f"{v} AS {s}")
    return ", ".join(cols)


# Typed readings from log entries; seq = line number plus the home's earlier files' line counts.
LOG_INGEST_READINGS_SQL = f"""
WITH t AS ({TIME_PARSE_EPOCH_SQL}),
e AS ({EVENT_LOG_ENTRIES_SQL}),
ok AS (
    SELECT e.home_id, e.file_name, e.line_no, t.timeday, e.body
    FROM e JOIN t USING (file_name, line_no) JOIN homes h ON h.home_id = e.home_id
    WHERE t.timeday IS NOT NULL AND json_valid(e.body) AND json_type(e.body) = 'OBJECT'
),
f AS (
    SELECT home_id, file_name,
           coalesce(sum(max(line_no)) OVER (PARTITION BY home_id ORDER BY file_name
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM ok GROUP BY home_id, file_name
)
SELECT ok.home_id, ok.file_name, ok.line_no, f.off + ok.line_no AS seq, ok.timeday,
       make_timestamp(ok.timeday * 1000000) AS ts, {_sensor_sql("ok.body", True)}
FROM ok JOIN f USING (home_id, file_name)
"""

# Valid messages decoded, one row per (home_id, seq).
MESSAGE_DECODE_BATCH_SQL = f"""
WITH m AS (
    SELECT home_id, seq, regexp_replace(body, '^\\s+|\\s+$', '', 'g') AS b FROM messages
),
v AS (
    SELECT *, json_extract(b, '$.timeday') AS tj FROM m
    WHERE json_valid(b) AND json_type(b) = 'OBJECT'
),
ok AS (
    SELECT *, TRY_CAST(json_extract_string(b, '$.timeday') AS BIGINT) AS timeday FROM v
    WHERE (json_type(tj) IN ('UBIGINT', 'BIGINT'))
       OR (json_type(tj) = 'VARCHAR' AND regexp_matches(json_extract_string(b, '$.timeday'), '^-?[0-9]{{1,18}}$'))
)
SELECT DISTINCT ON (home_id, seq) home_id, seq, timeday, make_timestamp(timeday * 1000000) AS ts, {_sensor_sql("b", True)}
FROM ok
"""
