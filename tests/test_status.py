"""The live status table, for messages in several orders and micro-batches."""

import os

import pytest
from pyspark.sql import functions as F

from meterline.sources.tables import read_table
from meterline.streaming import jobs as S
from meterline.streaming import status
from meterline.streaming import store as ST
from tests.helpers import assert_same_rows, duck
from tests.streams import land_in_order


@pytest.mark.parametrize(("order", "n_batches"), [("received_at", 1), ("received_at", 4), ("shuffled", 5)])
def test_status_is_the_same_for_any_order_and_batches(spark, data_root, scratch, order, n_batches):
    tables = os.path.join(data_root, "sf0.001")
    messages = read_table(spark, tables, "messages").withColumn("shuffled", F.xxhash64("msg_id", "received_at"))
    land_in_order(messages, f"{scratch}/landing", n_batches, order)
    for _ in range(2):  # the second run finds nothing new
        readings = ST.decoded_stream(S.message_stream(spark, f"{scratch}/landing", 1))
        status.keep_home_status(readings, f"{scratch}/status", f"{scratch}/ck").awaitTermination()
    got = status.home_status(spark, f"{scratch}/status").collect()
    assert got
    assert_same_rows(got, duck(tables).execute(status.LIVE_HOME_STATUS_SQL).fetchall())
