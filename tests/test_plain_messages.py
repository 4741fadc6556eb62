"""Messages without home or order: what the store holds depends only on the event logs."""

import os

import pytest
from pyspark.sql import functions as F

from meterline.schema import ALL_METRICS
from meterline.sources.logs import read_log_files
from meterline.streaming import plain
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder, files_per_batch", [("sf0.01", None), ("odd", 2)])
def test_replay_matches_sql(spark, data_root, scratch, folder, files_per_batch):
    tables = f"{data_root}/{folder}"
    lines, homes = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("log_lines", "homes"))
    got = plain.replay_logs(spark, lines, homes, f"{scratch}/run", files_per_batch)
    assert_same_rows(got.collect(), duck(tables).execute(plain.LOG_REPLAY_POINTS_SQL).fetchall())
    assert {r.metric for r in got.select("metric").distinct().collect()} == set(ALL_METRICS)
    bodies = spark.read.text(f"{scratch}/run/messages").where(F.col("value").contains("home_id") | F.col("value").contains("seq"))
    assert bodies.count() == 0


def test_stop_resume_and_quarantine(spark, scratch):
    """Made-up messages of one home: the second file comes after a stop, and some lines are broken."""
    home = f"{scratch}/messages/home_id=7"
    os.makedirs(home)

    def send(name, *bodies):
        with open(f"{home}/{name}", "w") as file:
            file.write("".join(f"{b}\n" for b in bodies))

    def go_on():
        stream = plain.plain_message_stream(spark, f"{scratch}/messages")
        plain.ingest_plain_messages(stream, f"{scratch}/readings", f"{scratch}/bad", f"{scratch}/ck").awaitTermination()

    send("b.json", '{"timeday":"900","th1":5,"w1":0.5}', '{"timeday":"900","th1":5,"w1":0.5}', '{"timeday":"9')
    go_on()
    send("a.json", '{"timeday":"0","th1":4}', '{"th1":4}')
    go_on()
    go_on()
    readings = plain.arrival_seq(spark.read.parquet(f"{scratch}/readings")).orderBy("seq").collect()
    assert [(r.home_id, r.timeday, r.th1) for r in readings] == [(7, 0, 4), (7, 900, 5), (7, 900, 5)]
    bad = spark.read.parquet(f"{scratch}/bad").orderBy("file_name").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.reason) for r in bad] == [
        ("a.json", 2, "timeday missing"),
        ("b.json", 3, "body is not a JSON object"),
    ]


def test_line_numbers_across_splits(spark, scratch):
    """Files cut into stretches that many tasks read give the same numbers as reading from the top."""
    files = {f"{scratch}/{n}.json": [f"{n} {i} {'x' * (i * 37 % 90)}" + "\r" * (i % 5 == 0) for i in range(n)] for n in (1, 700, 2500)}
    for path, lines in files.items():
        with open(path, "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert spark.read.text(list(files)).rdd.getNumPartitions() > 10
        got = {(os.path.basename(r.file_name), r.line_no, r.line) for r in read_log_files(spark, list(files)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(os.path.basename(p), i, line) for p, lines in files.items() for i, line in enumerate(lines, 1)}
