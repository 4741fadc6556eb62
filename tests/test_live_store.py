"""The continuous job's store depends only on the readings, not on how they are received."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.streaming import jobs as S
from meterline.streaming import store as ST
from meterline.streaming.live import publish_batch
from meterline.streaming.upkeep import compact_store, purge_streamed_store, stored_points
from tests.helpers import assert_same_rows, duck
from tests.streams import land_in_order


@pytest.fixture(scope="module")
def messages(spark, data_root):
    """Messages of sf0.001, and what the store holds once all are consumed."""
    tables = os.path.join(data_root, "sf0.001")
    return spark.read.parquet(f"{tables}/messages.parquet"), duck(tables).execute(ST.METRIC_STREAM_STORE_SQL).fetchall()


@pytest.mark.parametrize("order, n_batches", [("received_at", 1), ("received_at", 8), ("shuffled", 5)])
def test_store_is_the_same_for_any_order_and_batches(spark, messages, scratch, order, n_batches):
    table, want = messages
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    land_in_order(table.withColumn("shuffled", F.xxhash64("msg_id", "received_at")), landing, n_batches, order)
    readings = ST.decoded_stream(S.message_stream(spark, landing, 1))
    ST.publish_points(readings, store, f"{scratch}/ck").awaitTermination()
    assert_same_rows(stored_points(spark, store).collect(), want)


def test_batch_run_again_and_copies_change_nothing(spark, messages, scratch):
    """As after a failure: each batch runs twice, and the last one brings every message again."""
    table, want = messages
    readings = ST.decoded_stream(table)
    part = F.pmod(F.xxhash64("home_id", "seq"), F.lit(2))
    for batch_id, batch in enumerate([readings.where(part == 0), readings.where(part == 1), readings]):
        for _ in range(2):
            publish_batch(batch, batch_id, scratch)
    assert_same_rows(stored_points(spark, scratch).collect(), want)
    assert spark.read.parquet(f"{scratch}/points/batch_id=2").count() == 0


def test_batch_of_copies_reaches_no_stored_reading(spark, messages, scratch):
    table, want = messages
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    for _ in range(2):
        table.coalesce(1).write.mode("append").parquet(landing)
        ST.publish_points(ST.decoded_stream(S.message_stream(spark, landing)), store, f"{scratch}/ck").awaitTermination()
    batches = spark.read.parquet(f"{store}/readings").groupBy("batch_id").count().collect()
    assert [(r.batch_id, r["count"] > 0) for r in batches] == [(0, True)]
    assert_same_rows(stored_points(spark, store).collect(), want)


def test_upkeep_between_batches(spark, messages, scratch):
    """Compacting after each batch changes nothing, even where later readings take points back."""
    table, want = messages
    readings = ST.decoded_stream(table)
    part = F.pmod(F.xxhash64("home_id", "seq"), F.lit(3))
    for batch_id in range(3):
        publish_batch(readings.where(part == batch_id), batch_id, scratch)
        compact_store(spark, scratch)
    assert_same_rows(stored_points(spark, scratch).collect(), want)
    day_ms = 86_400_000
    start = sorted(r[2] for r in want)[len(want) // 2] // day_ms
    first, last = (dt.date(1970, 1, 1) + dt.timedelta(start + k) for k in (0, 8))
    in_range = [r for r in want if start <= r[2] // day_ms <= start + 8]
    assert in_range
    assert_same_rows(stored_points(spark, scratch, first, last).collect(), in_range)


def test_purge_while_the_stream_goes_on(spark, messages, scratch, data_root):
    table, want = messages
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    land_in_order(table, landing, 3, "received_at")

    def go_on():
        ST.publish_points(ST.decoded_stream(S.message_stream(spark, landing)), store, f"{scratch}/ck").awaitTermination()

    go_on()
    some = want[0]
    requests = [(1, "avgTh1", None, 0), (2, "avgTh1", some[0], 0), (3, "w1", some[0], some[2]), (4, "W1", None, 0), (5, "w1 ", None, 0)]
    asked = spark.createDataFrame(requests, "request_id long, metric string, home_id long, start_ms long")

    def deleted(r, metric, home, start):
        return r[1] == metric and home in (None, r[0]) and r[2] >= start

    counts = {i: sum(deleted(r, *rest) for r in want) for i, *rest in requests}
    assert dict(purge_streamed_store(spark, store, asked).collect()) == counts and counts[1] and counts[3]
    left = [r for r in want if not any(deleted(r, *rest) for _, *rest in requests)]
    folders = set(os.listdir(f"{store}/compacted"))
    go_on()  # without new messages
    assert set(dict(purge_streamed_store(spark, store, asked).collect()).values()) == {0}
    assert set(os.listdir(f"{store}/compacted")) == folders
    assert_same_rows(stored_points(spark, store).collect(), left)
    # A home that is new to the stream; made up for the test.
    body = '{"timeday":"1731735900","th1":18,"w1":0.5}'
    late = spark.createDataFrame([(-1, -7, 1, dt.datetime(2025, 1, 1), False, body)], table.schema)
    late.write.mode("append").parquet(landing)
    go_on()
    new = [tuple(r) for r in stored_points(spark, store).where("home_id = -7").collect()]
    assert {r[1] for r in new} == {"th1", "th2", "hvac1", "hvac2", "miac1", "miac2", "etot", "mov1", "wtot"}
    assert_same_rows(stored_points(spark, store).collect(), left + new)
