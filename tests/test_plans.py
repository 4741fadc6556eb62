"""Physical plans of the batch jobs: JVM-only, no single-partition exchange, pruned scans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.plans import daily, ingest, raw
from meterline.streaming import upkeep


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_series_reads_only_needed_columns(spark, data_root):
    plan = _plan(raw.raw_hvac1_job(spark, os.path.join(data_root, "sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "hvac1" in schema and "wtot" not in schema and "etot" not in schema


def test_full_reading_filter_reaches_the_scan(spark, data_root):
    for job in (raw.raw_th1_job, daily.daily_avg_th1_job):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThan(th1,0)" in plan


def test_backfill_clears_a_day_that_lost_its_readings(spark, data_root, scratch):
    readings = daily.load_readings(spark, f"{data_root}/sf0.001")
    first, last = dt.date(2024, 6, 9), dt.date(2024, 6, 11)
    source, report = f"{scratch}/readings", f"{scratch}/report"
    readings.write.parquet(source)
    before = {r.day for r in daily.write_daily_report(spark, source, report).select("day").distinct().collect()}
    gone = dt.date(2024, 6, 10)
    assert gone in before
    fewer = f"{scratch}/fewer"
    readings.where(F.to_date("ts") != F.lit(gone)).write.parquet(fewer)
    daily.backfill_daily_report(spark, fewer, report, first, last)
    assert {r.day for r in spark.read.parquet(report).select("day").distinct().collect()} == before - {gone}


@pytest.mark.parametrize("job", [ingest.message_decode_batch_job, ingest.log_ingest_readings_job, ingest.log_to_message_files_job])
def test_each_body_is_parsed_once(spark, data_root, job):
    assert _plan(job(spark, f"{data_root}/sf0.001")).count("from_json") == 1


def test_each_sensor_is_read_as_a_number_once(spark, data_root):
    plan = _plan(ingest.message_decode_batch_job(spark, f"{data_root}/sf0.001"))
    assert plan.count(".th1 as double") == 1


def test_compaction_deals_points_out_once(spark):
    new = spark.createDataFrame([], f"{upkeep.WRITES}, batch_id bigint, date date")
    old = spark.createDataFrame([], f"{upkeep.WRITES}, shown boolean, date date")
    assert _plan(upkeep.with_writes(old, new)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [daily.watermark_drop_w1_job])
def test_gap_scan_runs_once(spark, data_root, job):
    """The plan that ran reads the readings for the scan and for its summary of blocks."""
    df = job(spark, f"{data_root}/sf0.001")
    df.collect()
    assert _plan(df).split("== Initial Plan ==")[0].count("FileScan") == 2
