"""Place each reading of a stream in its home's ``seq`` order, however late it is received.

State per home is a line of readings, cut into blocks of neighbours.  A block
that grows too long is split, so blocks are of similar size however far apart a
home's sequence numbers lie.  A micro-batch loads the blocks that its readings
fall into and those right beside them, so its cost follows from its own size, not
from the home's history.  The line also tells resent copies from new readings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructField, StructType

from meterline.schema import (
    ADMIT_MAX_GAP_S,
    SECONDS_PER_DAY,
    SENSOR_TYPES,
    SENSORS,
    TEN_DAY_MIN_GAP_S,
    TWO_DAY_GAP_S,
)

#: A block holds at most two to this power of readings, 16 KB.
BLOCK_BITS = 10
#: The first block takes all readings before the second one.
FIRST_BLOCK = np.iinfo(np.int64).min
#: Readings of a home that are placed at once; a very busy one may send many more in one micro-batch.
ROWS_AT_ONCE = 100_000
READING = np.dtype([("seq", "<i8"), ("timeday", "<i8")])
KEY = ["home_id", "seq", "timeday"]

ROUTING_SCHEMA = (
    "home_id long, seq long, timeday long, gap long, admitted boolean, two_day_late boolean, ten_day_late boolean, version long"
)
DAY_COUNT_SCHEMA = "home_id long, day_n long, n_rows long"


def place(
    rows: np.ndarray, blocks: np.ndarray, load: Callable[[int], np.ndarray], save: Callable[[int, np.ndarray], None]
) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Add readings to a home's line.

    ``blocks`` are the sequence numbers at which blocks start, in order; a block
    is loaded and saved by its start.  Returns the starts as they are afterwards,
    the readings that are new, and these together with the readings right behind
    them, whose ``gap`` may have changed; ``gap_before`` is what it was.
    """
    rows = rows[np.unique(rows["seq"], return_index=True)[1]]
    starts = blocks if len(blocks) else np.array([FIRST_BLOCK])
    touched = np.unique(np.searchsorted(starts, rows["seq"], "right") - 1)
    beside = np.unique(np.clip(np.concatenate([touched - 1, touched, touched + 1]), 0, len(starts) - 1))
    known = np.concatenate([rows[:0], *[load(start) for start in starts[beside].tolist() if len(blocks)]])
    line = np.concatenate([known, rows[~np.isin(rows["seq"], known["seq"])]])
    order = np.argsort(line["seq"])
    line, is_new = line[order], order >= len(known)
    block = np.searchsorted(starts, line["seq"], "right") - 1
    after = [starts]
    for changed in np.unique(block[is_new]).tolist():
        held = line[np.searchsorted(block, changed) : np.searchsorted(block, changed, "right")]
        first, *others = np.array_split(held, -(-len(held) >> BLOCK_BITS))
        save(int(starts[changed]), first)
        for part in others:
            save(int(part["seq"][0]), part)
        after.append(np.array([part["seq"][0] for part in others], np.int64))
    gap = np.full(len(line), np.nan)
    gap[1:] = line["timeday"][:-1] - line["timeday"][1:]
    gap_before, known_times = np.full(len(line), np.nan), line["timeday"][~is_new]
    gap_before[np.flatnonzero(~is_new)[1:]] = known_times[:-1] - known_times[1:]
    behind = np.concatenate([[False], is_new[:-1]])
    columns = {name: line[name] for name in line.dtype.names}
    placed = pd.DataFrame({**columns, "gap": gap, "gap_before": gap_before})[is_new | behind]
    return np.sort(np.concatenate(after)), line[is_new], placed


class HomeLine(StatefulProcessor):
    """Keeps a home's line of readings in Spark's state store."""

    #: What the line holds of each reading.
    reading = READING

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.line = handle.getMapState("line", "start long", "readings binary")
        self.index = handle.getValueState("index", "version long, starts binary")

    def load(self, start: int) -> np.ndarray:
        return np.frombuffer(self.line.getValue((start,))[0], self.reading)

    def save(self, start: int, readings: np.ndarray) -> None:
        self.line.updateValue((start,), (readings.tobytes(),))

    def packed(self, frame: pd.DataFrame) -> np.ndarray:
        """What the line holds of a frame's readings."""
        rows = np.empty(len(frame), self.reading)
        for name in self.reading.names:
            rows[name] = frame[name]
        return rows

    def parts(self, frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        """A micro-batch's readings in ``seq`` order, part by part, so that each block is loaded about once."""
        rows = np.concatenate([self.packed(frame) for frame in frames])
        order = np.argsort(rows["seq"], kind="stable")
        for first in range(0, len(order), ROWS_AT_ONCE):
            yield rows[order[first : first + ROWS_AT_ONCE]]

    def add(self, rows: np.ndarray) -> tuple[int, np.ndarray, pd.DataFrame]:
        """The number of this change to the line, the new readings, and all whose gap is new."""
        version, starts = self.index.get() if self.index.exists() else (0, b"")
        blocks, new, placed = place(rows, np.frombuffer(starts, np.int64), self.load, self.save)
        self.index.update((version + 1, blocks.tobytes()))
        return version + 1, new, placed

    def close(self) -> None:
        pass


class LateRouting(HomeLine):
    """Each new reading's gap and feeds; readings whose gap has changed follow again with a later version."""

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        for part in self.parts(rows):
            version, _, placed = self.add(part)
            gap = placed["gap"]
            yield pd.DataFrame(
                {
                    "home_id": key[0],
                    "seq": placed["seq"],
                    "timeday": placed["timeday"],
                    "gap": gap.astype("Int64"),
                    "admitted": gap <= ADMIT_MAX_GAP_S,
                    "two_day_late": gap == TWO_DAY_GAP_S,
                    "ten_day_late": gap >= TEN_DAY_MIN_GAP_S,
                    "version": version,
                }
            )


class DayCounts(HomeLine):
    """Readings per UTC day, copies once: the new total of each day that has grown."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.counts = handle.getValueState("day_counts", "counts binary")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        packed = self.counts.get()[0] if self.counts.exists() else b""
        before = pd.Series(dict(np.frombuffer(packed, np.int64).reshape(-1, 2).tolist()), dtype="int64")
        added = pd.Series(dtype="int64")
        for part in self.parts(rows):
            new = pd.Series(self.add(part)[1]["timeday"] // SECONDS_PER_DAY).value_counts()
            added = added.add(new, fill_value=0).astype("int64")
        totals = before.add(added, fill_value=0).astype("int64")
        self.counts.update((np.column_stack([totals.index, totals]).astype(np.int64).tobytes(),))
        grown = totals[added.index]
        yield pd.DataFrame({"home_id": key[0], "day_n": grown.index, "n_rows": grown.to_numpy()}).astype("int64")


class FirstCopies(HomeLine):
    """Rows of readings that the home hasn't sent before."""

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        for frame in rows:
            _, new, _ = self.add(self.packed(frame))
            yield frame[frame["seq"].isin(new["seq"])].drop_duplicates("seq")


def per_home(readings: DataFrame, processor: HomeLine, schema: str, mode: str) -> DataFrame:
    """Run a processor over a stream of readings.  State of many keys per home needs the RocksDB state store."""
    readings.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return readings.groupBy("home_id").transformWithStateInPandas(processor, schema, mode, "None")


def late_routing(readings: DataFrame) -> DataFrame:
    return per_home(readings.select(*KEY), LateRouting(), ROUTING_SCHEMA, "Append")


def day_counts(readings: DataFrame) -> DataFrame:
    return per_home(readings.select(*KEY), DayCounts(), DAY_COUNT_SCHEMA, "Update")


def first_copies(readings: DataFrame) -> DataFrame:
    """A stream of readings without resent copies, whichever micro-batch the first one came in.

    Sensors pass through the state's workers as text, so that no value changes.
    """
    sensors = F.to_json(F.struct(*SENSORS)).alias("sensors")
    new = per_home(readings.select(*KEY, sensors), FirstCopies(), "home_id long, seq long, timeday long, sensors string", "Append")
    return new.withColumn("sensors", F.from_json("sensors", StructType([StructField(s, t) for s, t in SENSOR_TYPES.items()]))).select(*KEY, "sensors.*")
