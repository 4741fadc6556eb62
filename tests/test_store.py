"""Point store: compaction, purge in place, payloads and delivery."""

import json
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.operators.delivery import send_with_retry
from meterline.plans.daily import backfill_daily_report, write_daily_report

POINTS = "home_id long, metric string, timestamp long, value double, seq long"


def _points(spark):
    # Made-up store rows: a rewrite, an exact repeat, a seconds-era time.
    rows = [
        (1, "w1", 1731715200, 0.5, 1),  # seconds
        (1, "w1", 1731715200000, 0.75, 5),  # same time in ms, later write
        (1, "avgTh1", 1731801600000, 13.5, 2),
        (1, "avgTh1", 1731801600000, 13.5, 2),  # exact repeat
        (2, "avgTh1", 1731801600000, 20.0, 3),
        (2, "avgTh1 ", 1731888000000, 21.0, 4),  # metric with trailing space
        (2, "maxEtot", 1731888000000, 1000.0, 6),
    ]
    return spark.createDataFrame(rows, POINTS)


def test_ingest_writers(spark, data_root, scratch):
    from meterline.plans.ingest import decode_message_table, ingest_log_lines

    tables = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(tables, "log_lines.parquet"))
    homes = spark.read.parquet(os.path.join(tables, "homes.parquet"))
    readings_out, quarantine = os.path.join(scratch, "log_readings"), os.path.join(scratch, "log_rejects")
    ingest_log_lines(lines, homes, readings_out, quarantine)
    stored = spark.read.parquet(readings_out)
    assert "date" in stored.columns and stored.count() > 0
    assert stored.filter(F.col("date") != F.to_date(F.timestamp_seconds("timeday"))).count() == 0
    rejects = spark.read.parquet(quarantine)
    assert set(rejects.columns) == {"file_name", "line_no", "line", "reason"} and rejects.count() > 0

    messages = spark.read.parquet(os.path.join(tables, "messages.parquet"))
    decode_message_table(messages, os.path.join(scratch, "msg_readings"), os.path.join(scratch, "msg_rejects"))
    assert spark.read.parquet(os.path.join(scratch, "msg_readings")).count() > 0
    assert spark.read.parquet(os.path.join(scratch, "msg_rejects")).select("reason").distinct().count() >= 1


def test_other_requests_go_on_while_failed_ones_wait():
    """Each request fails once; their waiting times overlap."""
    seen = Counter()

    def transport(payloads):
        seen[payloads[0]] += 1
        if seen[payloads[0]] == 1:
            raise ConnectionError("busy")

    started = time.monotonic()
    send_with_retry(transport, [[str(i)] for i in range(250)], retries=1, backoff_s=0.2)
    assert set(seen.values()) == {2} and len(seen) == 250
    assert time.monotonic() - started < 5  # one after another they would wait for 50 s


def test_request_that_keeps_failing_fails_the_delivery():
    seen = Counter()

    def transport(payloads):
        seen[payloads[0]] += 1
        if payloads == ["b"]:
            raise ConnectionError("no route")

    with pytest.raises(ConnectionError, match="no route"):
        send_with_retry(transport, [["a"], ["b"], ["c"]], retries=2, backoff_s=0.05)
    assert seen == {"a": 1, "b": 3, "c": 1}
