"""Compare all texts of a corpus with each other through packed blocks of rows.

Rows are packed into blocks of a few megabytes.  For a question such as
"which of these passages does any other block have?" each block sends one
sorted run of distinct hashes, cut into ranges of hash values.  A task for
each range merges the runs of all blocks and answers every entry with a code.
A passage that a third of the corpus holds is one entry of each block, so no
task grows with the number of its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.textcodes import small_batches
from meterline.session import checkpoint_root

BLOCK_BYTES = 1 << 20
RANGE_BYTES = 1 << 24
LEAST_RANGES = 96

#: One row per block and range of hashes: the entries are one or two arrays of 64-bit values.
RUN_SCHEMA = "hash_range int, block long, hashes binary, seconds binary"
Entries = tuple[np.ndarray, np.ndarray | None]
Decide = Callable[[np.ndarray, np.ndarray | None, np.ndarray], np.ndarray]


def pack_blocks(rows: DataFrame, text_col: str) -> DataFrame:
    """Pack whole rows, all columns included, into checkpointed blocks (block, n_bytes, payload).

    The checkpoint fixes which rows form a block, so later passes over the
    blocks agree even if executors are lost in between.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        held: list[pa.RecordBatch] = []
        size = 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            return pa.RecordBatch.from_pydict(
                {"block": [block], "n_bytes": [size], "payload": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
            )

        for batch in small_batches(batches, text_col, BLOCK_BYTES):
            if held and size + batch.nbytes > BLOCK_BYTES:
                yield packed()
                block, held, size = block + 1, [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield packed()

    checkpoint_root(rows.sparkSession)
    return rows.mapInArrow(pack, "block long, n_bytes long, payload binary").checkpoint()


def unpack(payload: bytes) -> pa.RecordBatch:
    """The rows of a block."""
    return pa.ipc.open_stream(payload).read_all().combine_chunks().to_batches()[0]


def range_count(blocks: DataFrame) -> int:
    """Ranges of hashes such that one range's entries fit easily into a task, at any corpus size."""
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return LEAST_RANGES + size // RANGE_BYTES


def send_runs(blocks: DataFrame, entries: Callable[[dict], Entries], ranges: int) -> DataFrame:
    """Each block's entries, sorted and distinct, as RUN_SCHEMA rows.  ``entries`` gets the block's row."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                hashes, seconds = entries(row)
                cuts = _cuts(hashes, ranges)
                own = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]

                def parts(values: np.ndarray | None) -> pa.Array:
                    found = [None if values is None else values[cuts[k] : cuts[k + 1]].tobytes() for k in own]
                    return pa.array(found, pa.binary())

                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array([row["block"]] * len(own), pa.int64()), parts(hashes), parts(seconds)],
                    names=["hash_range", "block", "hashes", "seconds"],
                )

    return blocks.mapInArrow(send, RUN_SCHEMA)


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hash values begins in a sorted run."""
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


def merge_runs(runs: DataFrame, decide: Decide, in_order: bool = False) -> DataFrame:
    """Merge the runs of each range and answer each block: (block, answers), in the order of its entries.

    ``decide`` gets the hashes, the second values and the number of the run
    that each entry came from, and returns a small code for each entry.  With
    ``in_order``, runs are numbered in the order of their blocks.
    """

    def merge(table: pa.Table) -> pa.Table:
        if in_order:
            table = table.sort_by("block")
        hashes = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
        seconds = None
        if table["seconds"].null_count == 0:
            seconds = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["seconds"]])
        sizes = [len(x) for x in hashes]
        codes = decide(np.concatenate(hashes), seconds, np.repeat(np.arange(len(sizes)), sizes)).astype(np.uint8)
        answers = [x.tobytes() for x in np.split(codes, np.cumsum(sizes)[:-1])]
        return pa.table({"block": table["block"], "hash_range": table["hash_range"], "codes": pa.array(answers, pa.binary())})

    answers = runs.groupBy("hash_range").applyInArrow(merge, "block long, hash_range int, codes binary")
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("hash_range", "codes"))).alias("answers"))


def answer_codes(answers: list[dict] | None) -> np.ndarray:
    """A block's answers as one array."""
    return np.frombuffer(b"".join(x["codes"] for x in answers or []), np.uint8)


def in_several_runs(hashes: np.ndarray, _seconds: np.ndarray | None, _run: np.ndarray) -> np.ndarray:
    """1 for each entry that another run has too; entries are distinct within a run."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), np.uint8)
    out[order[1:][same]] = 1
    out[order[:-1][same]] = 1
    return out


def in_earlier_run(hashes: np.ndarray, _seconds: np.ndarray | None, _run: np.ndarray) -> np.ndarray:
    """1 for each entry that a run before its own has too; entries are distinct within a run."""
    order = np.argsort(hashes, kind="stable")
    out = np.zeros(len(hashes), np.uint8)
    out[order[1:][hashes[order][1:] == hashes[order][:-1]]] = 1
    return out


def smaller_elsewhere(hashes: np.ndarray, seconds: np.ndarray, _run: np.ndarray) -> np.ndarray:
    """1 for each entry whose hash another run has with a smaller second value."""
    order = np.lexsort((seconds, hashes))
    h, s = hashes[order], seconds[order]
    first = np.concatenate([[True], h[1:] != h[:-1]])
    least = s[np.flatnonzero(first)][np.cumsum(first) - 1]
    out = np.zeros(len(hashes), np.uint8)
    out[order] = s > least
    return out


class Selected:
    """The gram that stands for each window of a sequence: the one with the smallest hash, the last if tied.

    Equal windows choose the same gram at the same place, so two equal
    windows always meet through their grams.  Neighbouring windows that chose
    the same gram form a run from ``low`` to ``high`` (window starts).
    """

    STEP = 1 << 18
    PLACE = np.uint64((1 << 20) - 1)

    def __init__(self, prefix, offsets: np.ndarray, window: int, gram: int):
        width = window - gram + 1
        total = prefix.size - window + 1
        grams, lows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first in range(0, total, self.STEP):
            last = min(total, first + self.STEP)
            key = prefix.of_range(first, last + width - 1, gram)
            key |= self.PLACE
            key -= np.arange(len(key), dtype=np.uint64)
            reach = 1
            while reach * 2 <= width:
                key = np.minimum(key[:-reach], key[reach:])
                reach *= 2
            n = last - first
            key = np.minimum(key[:n], key[width - reach : width - reach + n])
            gram_at = (self.PLACE - (key & self.PLACE)).astype(np.int64) + first
            change = np.concatenate([[0], np.flatnonzero(gram_at[1:] != gram_at[:-1]) + 1])
            grams.append(gram_at[change])
            lows.append(change + first)
        at, low = np.concatenate(grams), np.concatenate(lows)
        new = np.concatenate([[True], at[1:] != at[:-1]])[: len(at)]
        at, low = at[new], low[new]
        high = np.concatenate([low[1:] - 1, [total - 1]])[: len(at)]
        text = np.searchsorted(offsets, at, side="right") - 1
        low = np.maximum(low, offsets[text])
        high = np.minimum(high, offsets[text + 1] - window)
        whole = low <= high
        self.at, self.low, self.high, self.text = at[whole], low[whole], high[whole], text[whole]

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """The starts of all windows of the chosen runs."""
        return stretches(self.low[chosen], self.high[chosen] + 1)


def stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """start, start + 1, ..., end - 1 of each stretch, one after the other."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
