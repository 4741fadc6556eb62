"""Streams against their stated results, across batch splits and a restart."""

import os

import pytest

from meterline.streaming import jobs as S
from meterline.streaming import store as ST
from meterline.plans import ingest
from tests.helpers import assert_same_rows, duck
from tests.streams import land_in_order

CASES = {
    "late_routing": (S.late_routing, S.STREAM_LATE_ROUTING_SQL),
    "daily_water": (S.daily_water, S.STREAM_DAILY_WATER_SQL),
    "watermark_readings": (S.watermark_readings, S.STREAM_WATERMARK_READINGS_SQL),
    "daily_delta": (S.daily_delta, S.STREAM_DAILY_DELTA_SQL),
    "daily_report": (S.daily_report, S.STREAM_DAILY_REPORT_SQL),
    "residual_join": (S.residual_join, S.STREAM_RESIDUAL_JOIN_SQL),
}


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    tables = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("landing") / "readings")
    land_in_order(spark.read.parquet(f"{tables}/readings.parquet"), folder, 4)
    return tables, folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_statement(spark, landed, tmp_path, name):
    tables, folder = landed
    job, sql = CASES[name]
    S.run_append(job(S.reading_stream(spark, folder, 1)), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out"))
    got = (S.final_routing(out) if name == "late_routing" else out).collect()
    assert_same_rows(got, duck(tables).execute(sql).fetchall())


def test_report_survives_restart(spark, data_root, tmp_path):
    """Stop after part of the input, add the rest, resume from the checkpoint."""
    tables = os.path.join(data_root, "sf0.001")
    staging = str(tmp_path / "staging")
    files = land_in_order(spark.read.parquet(f"{tables}/readings.parquet"), staging, 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def move(some):
        for f in some:
            os.link(f, landing / os.path.basename(f))
            st = os.stat(f)
            os.utime(landing / os.path.basename(f), (st.st_mtime, st.st_mtime))

    move(files[:3])
    S.run_append(S.daily_report(S.reading_stream(spark, str(landing), 1)), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    move(files[3:])
    S.run_append(S.daily_report(S.reading_stream(spark, str(landing), 1)), out, ck).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert 0 < first < len(got)
    assert_same_rows(got, duck(tables).execute(S.STREAM_DAILY_REPORT_SQL).fetchall())


def test_tumbling_counts(spark, landed, tmp_path):
    tables, folder = landed
    out = str(tmp_path / "out")
    S.run_upserts(S.tumbling_day_counts(S.reading_stream(spark, folder, 1)), out, str(tmp_path / "ck")).awaitTermination()
    got = S.latest_upserts(spark, out, ["home_id", "window_start"]).select("home_id", "window_start", "window_end", "n_rows")
    assert_same_rows(got.collect(), duck(tables).execute(S.STREAM_TUMBLING_DAY_SQL).fetchall())


def test_message_ingest_exactly_once_across_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    staging = str(tmp_path / "staging")
    files = land_in_order(spark.read.parquet(f"{tables}/messages.parquet"), staging, 5, order="received_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    readings_out, quarantine, ck = str(tmp_path / "readings"), str(tmp_path / "quarantine"), str(tmp_path / "ck")
    for i, chunk in enumerate([files[:2], files[2:]]):
        for f in chunk:
            os.link(f, landing / os.path.basename(f))
        ST.ingest_messages(S.message_stream(spark, str(landing), 1), readings_out, quarantine, ck).awaitTermination()
    got = ST.ingested_readings(spark, readings_out).collect()
    assert_same_rows(got, duck(tables).execute(ingest.MESSAGE_DECODE_BATCH_SQL).fetchall())
    assert spark.read.parquet(quarantine).count() > 0


def test_log_to_messages_to_readings_round_trip(spark, data_root, tmp_path):
    """Log lines -> message text files -> message stream -> readings equals direct ingest."""
    tables = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    homes = spark.read.parquet(f"{tables}/homes.parquet")
    folder = str(tmp_path / "messages")
    ingest.publish_log_messages(lines, homes, folder, str(tmp_path / "quarantine"))
    readings_out = str(tmp_path / "readings")
    stream = S.text_message_stream(spark, folder, 2)
    ST.ingest_messages(stream, readings_out, str(tmp_path / "q2"), str(tmp_path / "ck")).awaitTermination()
    got = ST.ingested_readings(spark, readings_out).drop("ts")
    want = ingest.log_ingest_readings_job(spark, tables).drop("file_name", "line_no", "ts")
    assert got.count() == want.count() > 0
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_global_watermark_equals_per_home_rule_for_one_home(spark, data_root, tmp_path):
    """With a single home, Spark's watermark and the per-home rule close the same days."""
    tables = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    home = readings.groupBy("home_id").count().orderBy("count", ascending=False).first().home_id
    one = readings.filter(readings.home_id == home).filter("th1 > 0")
    landing = str(tmp_path / "landing")
    land_in_order(one, landing, 5)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    S.run_append(S.watermark_readings(S.reading_stream(spark, landing, 1)), a, str(tmp_path / "cka")).awaitTermination()
    S.run_append(S.watermark_readings_global(S.reading_stream(spark, landing, 1)), b, str(tmp_path / "ckb")).awaitTermination()
    per_home = {r.day: r for r in spark.read.parquet(a).collect()}
    spark_wm = {r.day: r for r in spark.read.parquet(b).collect()}
    common = set(per_home) & set(spark_wm)
    assert len(common) >= len(per_home) - 2 > 0
    for d in common:
        assert per_home[d].sumHvac1 == spark_wm[d].sumHvac1 and per_home[d].maxEtot == spark_wm[d].maxEtot


def test_quarantine_stream(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    landing = str(tmp_path / "landing")
    land_in_order(spark.read.parquet(f"{tables}/messages.parquet"), landing, 3, order="received_at")
    out = str(tmp_path / "quarantine")
    ST.quarantine_messages(S.message_stream(spark, landing, 1), out, str(tmp_path / "ck")).awaitTermination()
    got = {r.msg_id for r in spark.read.parquet(out).select("msg_id").collect()}
    want = {r.msg_id for r in ST.rejected_messages(spark.read.parquet(f"{tables}/messages.parquet")).collect()}
    assert got == want and len(want) > 0


@pytest.mark.parametrize("n_files", [1, 7])
def test_report_and_water_hold_for_other_batch_cuts(spark, data_root, tmp_path, n_files):
    tables = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path / "landing")
    land_in_order(spark.read.parquet(f"{tables}/readings.parquet"), folder, n_files)
    for name in ("daily_report", "daily_water"):
        job, sql = CASES[name]
        out = str(tmp_path / name)
        S.run_append(job(S.reading_stream(spark, folder, 1)), out, str(tmp_path / f"ck-{name}")).awaitTermination()
        assert_same_rows(spark.read.parquet(out).collect(), duck(tables).execute(sql).fetchall())


def test_ingest_writes_few_files_per_date(spark, tmp_path):
    """Made-up messages of sixty days in one micro-batch; the next one reads those files again."""
    body = """concat('{"timeday":"', 1700000000 + id % 60 * 86400, '","th1":18}') AS body"""
    messages = spark.range(6000).selectExpr("id AS msg_id", "id % 7 AS home_id", "id AS seq", "timestamp_seconds(id) AS received_at", "false AS redelivered", body)
    messages.write.parquet(str(tmp_path / "landing"))
    out = str(tmp_path / "readings")
    stream = S.message_stream(spark, str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with a large micro-batch
    try:
        ST.ingest_messages(stream, out, str(tmp_path / "quarantine"), str(tmp_path / "ck")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    readings = spark.read.parquet(out)
    assert readings.count() == 6000 and len(readings.inputFiles()) < 2 * 60
