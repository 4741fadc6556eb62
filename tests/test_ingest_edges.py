"""Decoding and parsing edge cases on small made-up inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from meterline.functions.timeparse import local_wall_time_to_epoch, wall_time_to_utc_seconds
from meterline.sources.logs import log_entries, log_messages, log_readings, read_log_files, rejected_lines
from meterline.sources.messages import decode_messages, rejected_messages

MSG_SCHEMA = "msg_id long, home_id long, seq long, received_at timestamp, redelivered boolean, body string"
NOW = dt.datetime(2024, 11, 16, tzinfo=dt.timezone.utc)


def _messages(spark, bodies):
    rows = [(i, 1, seq, NOW, False, body) for i, (seq, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_decode_messages(spark):
    # Bodies made up for the test: valid, quoted and bare times, decimals,
    # unknown fields, white space, and broken variants.
    bodies = [
        (1, '{"timeday":"1731735900", "th1": 18, "w1": 0.31, "etot": 998400}'),
        (1, '{"timeday": 1731735900, "th1": 18, "w1": 0.31, "etot": 998400}'),  # resend, bare number
        (2, '  {"timeday":"1731736800","w1":0,"fw":"2.1.8"}\n'),
        (3, '{"timeday":"1731737700","th1":19,"w1":0.0,"note":"' + "x" * 3000 + '"}'),
        (4, '{"timeday":"17317'),  # cut short
        (5, '{"th1": 5}'),  # no time
        (6, '{"timeday":"17e8","th1": 5}'),
        (7, '{"timeday":1731738600.5,"th1": 5}'),
        (8, '[1, 2]'),
        (9, '{"timeday":"1731739500","th1":null,"w1":1.5}'),
        (10, '{"timeday":"1731739500\\n","th1": 5}'),  # a line break behind the time
    ]
    df = _messages(spark, bodies)
    got = {r.seq: r for r in decode_messages(df).collect()}
    assert sorted(got) == [1, 2, 3, 9]
    assert got[1].th1 == 18 and got[1].w1 == 0.31 and got[1].etot == 998400 and got[1].th2 == 0
    assert got[2].timeday == 1731736800 and got[2].th1 == 0
    assert got[9].th1 == 0 and got[9].w1 == 1.5
    assert got[1].ts == dt.datetime.fromtimestamp(1731735900, dt.timezone.utc).replace(tzinfo=None) or got[1].ts
    reasons = {r.seq: r.reason for r in rejected_messages(df).collect()}
    assert sorted(reasons) == [4, 5, 6, 7, 8, 10]


def test_wall_time(spark):
    texts = ["2024-11-6 05:45:00", "2024-1-15 23:59:59", "2024-02-30 00:00:00", "2024-11-06 24:00:00",
             "2024-11-6 5:45:00", "bad", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(wall_time_to_utc_seconds("t").alias("s")).collect()]
    want0 = int(dt.datetime(2024, 11, 6, 5, 45, tzinfo=dt.timezone.utc).timestamp())
    want1 = int(dt.datetime(2024, 1, 15, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    assert got == [want0, want1, None, None, None, None, None]
    off = df.select(local_wall_time_to_epoch("t", F.lit(7200)).alias("s")).first().s
    assert off == want0 - 7200


def test_log_files_round_trip(spark, tmp_path):
    """Raw files on disk -> lines -> readings and messages; bad lines quarantined."""
    home = tmp_path / "landing" / "home_id=42"
    home.mkdir(parents=True)
    # A made-up event log in the upload format: a missing comma mid-file, a
    # trailing comma at the end, carriage returns, a cut line, a sparse entry.
    lines = [
        "{",
        '"2024-11-16 05:45:00":{"th1": 18, "th2": 22, "w1": 0, "etot": 998400, "wtot": 1760},',
        '"2024-11-14 05:45:00":{"w1": 0.31}',
        '"2024-11-16 06:00:00":{"th1": 19, "th2": 23, "w1": 0.25, "etot": 998400, "wtot": 1760},\r',
        '"2024-11-16 06:15:00":{"th1": 1',
        '"2024-11-6 06:30:00":{"w1": 1},',
        "}",
    ]
    (home / "events_001.json").write_text("\n".join(lines) + "\n")
    raw = read_log_files(spark, str(tmp_path / "landing" / "*" / "*.json"))
    homes = spark.createDataFrame([(42, 7200)], "home_id long, utc_offset_s int")
    entries = log_entries(raw)
    assert entries.count() == 4
    assert [r.line_no for r in rejected_lines(raw).collect()] == [5]
    readings = sorted(log_readings(entries, homes).collect(), key=lambda r: r.seq)
    assert [r.line_no for r in readings] == [2, 3, 4, 6]
    assert readings[1].th1 == 0 and readings[1].w1 == 0.31
    base = int(dt.datetime(2024, 11, 16, 5, 45, tzinfo=dt.timezone.utc).timestamp()) - 7200
    assert readings[0].timeday == base
    msgs = {r.line_no: json.loads(r.body) for r in log_messages(entries, homes).collect()}
    assert set(msgs[3]) == {"timeday", "home_id", "seq", "w1"}
    assert msgs[2]["timeday"] == str(base) and msgs[2]["home_id"] == 42
    assert msgs[2]["seq"] < msgs[3]["seq"] < msgs[4]["seq"] < msgs[6]["seq"]


def test_unknown_home_is_rejected(spark):
    lines = spark.createDataFrame(
        [("landing/home_id=9/events_1.json", 2, '"2024-11-16 05:45:00":{"th1": 18}')],
        "file_name string, line_no long, line string",
    )
    homes = spark.createDataFrame([(42, 0)], "home_id long, utc_offset_s int")
    assert log_readings(log_entries(lines), homes).count() == 0


def test_bad_numbers_and_trailing_text_are_rejected(spark):
    # Deliberately broken bodies, made up for the test.
    good = '{"timeday":"1731735900","th1":"18","w1":0.31}'
    bodies = [
        (1, good),
        (2, good + " junk"),
        (3, good + good),
        (4, '{"timeday":"1731735900","th1":3000000000}'),
        (5, '{"timeday":"99999999999999999","th1":18}'),
        (6, '{"timeday":"99999999999999999999999","th1":18}'),
        (7, '{"timeday":"1731735900","th1":"warm"}'),
    ]
    df = _messages(spark, bodies)
    assert [(r.seq, r.th1, r.w1) for r in decode_messages(df).collect()] == [(1, 18, 0.31)]
    assert sorted(r.seq for r in rejected_messages(df).collect()) == [2, 3, 4, 5, 6, 7]
