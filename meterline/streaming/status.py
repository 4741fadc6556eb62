"""A live table with each home's newest reading and its use so far on that day.

State per home is its line of readings (``streaming.routing``), which tells
copies and how late each reading came, and one short row per calendar day.
A message received late corrects the day's figures, whatever the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle, StreamingQuery

from meterline.plans.daily import DAILY_REPORT_SQL
from meterline.plans.ingest import MESSAGE_DECODE_BATCH_SQL
from meterline.schema import ADMIT_MAX_GAP_S, SECONDS_PER_DAY, SENSORS
from meterline.streaming.jobs import latest_upserts, run_upserts
from meterline.streaming.routing import KEY, HomeLine, per_home

SUMS = ["hvac1", "hvac2", "miac1", "miac2", "mov1"]
METERS = ["etot", "wtot"]
#: Water is summed in whole millionths, so that its order doesn't matter.
WATER_UNIT = 1_000_000

#: How a home's days add up: counts and sums, and the highest meter values of full readings.
DAY_FIGURES = dict.fromkeys(["n_full", "n_water", "water", *SUMS], "sum") | dict.fromkeys(METERS, "max")
#: A meter without a full reading; it can't be read below -1.
UNREAD = -1

STATUS_SCHEMA = (
    "home_id long, timeday long, th1 int, th2 int, mov1 int, sumHvac1 double, sumHvac2 double, sumMiac1 double, "
    "sumMiac2 double, sumMov1 double, sumW1 double, diffMaxEtot double, diffMaxWtot double"
)


class HomeStatus(HomeLine):
    """Each home's status after a micro-batch that brought readings of it."""

    reading = np.dtype([("seq", "<i8"), ("timeday", "<i8"), ("water", "<i8")])

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.days = handle.getValueState("days", "figures binary")
        self.newest = handle.getValueState("newest", "timeday long, seq long, th1 int, th2 int, mov1 int")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        columns = ["day", *DAY_FIGURES]
        packed = self.days.get()[0] if self.days.exists() else b""
        days = pd.DataFrame(np.frombuffer(packed, np.int64).reshape(-1, len(columns)), columns=columns)
        newest = self.newest.get() if self.newest.exists() else None
        for frame in rows:
            frame = frame.assign(water=np.rint(frame["w1"].fillna(0) * WATER_UNIT).astype(np.int64))
            _, new, placed = self.add(self.packed(frame))
            full = frame[frame["seq"].isin(new["seq"]) & (frame["th1"] > 0)].drop_duplicates("seq").fillna(0)
            days = pd.concat([days, full_figures(full), water_changes(placed)])
            days = days.groupby("day", as_index=False).agg(DAY_FIGURES).astype(np.int64)
            if len(full):
                last = full.sort_values(["timeday", "seq"]).iloc[-1]
                found = tuple(int(last[name]) for name in ("timeday", "seq", "th1", "th2", "mov1"))
                newest = max(tuple(newest), found) if newest else found
        self.days.update((days[columns].to_numpy(np.int64).tobytes(),))
        if newest:
            self.newest.update(newest)
            yield status_row(key[0], newest, days)


def full_figures(full: pd.DataFrame) -> pd.DataFrame:
    """Figures that each full reading adds to its day."""
    meters = {name: full[name].clip(lower=UNREAD) for name in METERS}
    return full[SUMS].assign(day=full["timeday"] // SECONDS_PER_DAY, n_full=1, n_water=0, water=0, **meters).astype(np.int64)


def water_changes(placed: pd.DataFrame) -> pd.DataFrame:
    """What readings add to their day's water, or take from it if they are no longer admitted."""
    change = (placed["gap"] <= ADMIT_MAX_GAP_S).astype(int) - (placed["gap_before"] <= ADMIT_MAX_GAP_S).astype(int)
    changes = pd.DataFrame({"day": placed["timeday"] // SECONDS_PER_DAY, "n_water": change, "water": change * placed["water"]})
    return changes.assign(n_full=0, **dict.fromkeys(SUMS, 0), **dict.fromkeys(METERS, UNREAD))


def status_row(home_id: int, newest: tuple, days: pd.DataFrame) -> pd.DataFrame:
    timeday, _, th1, th2, mov1 = newest
    full = days[days["n_full"] > 0].set_index("day")
    today = full.loc[timeday // SECONDS_PER_DAY]
    earlier = full[full.index < today.name]
    before = earlier.iloc[-1] if len(earlier) else today
    sums = {f"sum{name.capitalize()}": [float(today[name])] for name in SUMS}
    deltas = {f"diffMax{name.capitalize()}": [float(today[name] - before[name])] for name in METERS}
    water = today["water"] / WATER_UNIT if today["n_water"] else None
    row = {"home_id": home_id, "timeday": timeday, "th1": th1, "th2": th2, "mov1": mov1, **sums, "sumW1": [water], **deltas}
    return pd.DataFrame(row).astype({"sumW1": "float64"})[[field.split()[0] for field in STATUS_SCHEMA.split(", ")]]


def keep_home_status(readings: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a status table up to date with a stream of readings; each micro-batch adds the homes it changed."""
    statuses = per_home(readings.select(*KEY, *SENSORS), HomeStatus(), STATUS_SCHEMA, "Update")
    return run_upserts(statuses, path, checkpoint, available_now)


def home_status(spark: SparkSession, path: str) -> DataFrame:
    """The table's current content: one row per home that has sent a full reading."""
    figures = ["sumHvac1", "sumHvac2", "sumMiac1", "sumMiac2", "sumMov1", "sumW1", "diffMaxEtot", "diffMaxWtot"]
    return latest_upserts(spark, path, ["home_id"]).select(
        "home_id",
        F.timestamp_seconds("timeday").alias("reading_time"),
        "th1",
        "th2",
        "mov1",
        F.date_from_unix_date(F.floor(F.col("timeday") / SECONDS_PER_DAY).cast("int")).alias("day"),
        *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in figures],
    )


# The final table in SQL (DuckDB, over a ``messages`` view); the tests compare them.
LIVE_HOME_STATUS_SQL = f"""
WITH readings AS ({MESSAGE_DECODE_BATCH_SQL}),
n AS (
    SELECT DISTINCT ON (home_id) home_id, timeday, ts, coalesce(th1, 0) AS th1, coalesce(th2, 0) AS th2,
           coalesce(mov1, 0) AS mov1, DATE '1970-01-01' + CAST(floor(timeday / 86400) AS INTEGER) AS day
    FROM readings WHERE th1 > 0 ORDER BY home_id, timeday DESC, seq DESC
)
SELECT home_id, timezone('UTC', to_timestamp(timeday)) AS reading_time, th1, th2, mov1, day, sumHvac1, sumHvac2, sumMiac1,
       sumMiac2, sumMov1, sumW1, diffMaxEtot, diffMaxWtot
FROM n JOIN ({DAILY_REPORT_SQL}) USING (home_id, day)
"""
