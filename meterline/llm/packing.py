"""Pack documents into training sequences of equal capacity.

Best fit, longest first: each document goes to the open sequence that it
leaves fullest.  A sequence carries bitmaps of the sources and of the groups
of copies that it holds; if the tightest one conflicts, the search goes on to
the next larger gap.  Documents are dealt at random to shards of a few
megabytes, and each shard is packed on its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

#: Bytes of a sequence, and documents of one source that it takes.
CAPACITY, PER_SOURCE = 16_384, 3
#: A document and the separator after it.
SEPARATOR = "\n"
SHARD_BYTES = 8 << 20
RESULT = "shard long, sequence int, n_bytes long, doc_ids array<long>, starts array<long>, text string"


class Sequences:
    """Open sequences of a shard, ordered by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.room: list[tuple[int, int]] = []
        self.held: list[list[int]] = []
        self.copies: list[int] = []
        self.sources: list[list[int]] = []

    def place(self, item: int, size: int, source: int, copies: int) -> None:
        """``source`` and ``copies`` are single bits."""
        at = bisect_left(self.room, (size, -1))
        while at < len(self.room):
            left, k = self.room[at]
            # The source's bit is set in one bitmap for each document of it.
            free = next((i for i, x in enumerate(self.sources[k]) if not x & source), None)
            if free is not None and not self.copies[k] & copies:
                del self.room[at]
                break
            at += 1
        else:
            left, k, free = self.capacity, len(self.held), 0
            self.held.append([])
            self.copies.append(0)
            self.sources.append([0] * self.per_source)
        self.held[k].append(item)
        self.copies[k] |= copies
        self.sources[k][free] |= source
        insort(self.room, (left - size, k))


def pieces(text: bytes, limit: int) -> list[tuple[int, int]]:
    """Cut a text into stretches of at most ``limit`` bytes between characters."""
    out, start = [], 0
    while start < len(text):
        end = min(len(text), start + limit)
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        out.append((start, end))
        start = end
    return out


def pack_documents(
    docs: DataFrame,
    copies: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    capacity: int = CAPACITY,
    per_source: int = PER_SOURCE,
) -> DataFrame:
    """Sequences of whole documents: (shard, sequence, n_bytes, doc_ids, starts, text).

    ``starts[i]`` is where document i's stretch begins in that document: 0,
    unless the document is longer than a sequence and continues from another.
    Each stretch ends with a line break, which counts.  A sequence holds at
    most one document of a group of ``copies`` and ``per_source`` of a source;
    a null group or source conflicts with none.  Every byte of every text is
    in one sequence.  Null and empty texts are in none.  Rows may repeat or
    lack an id.  Other columns are left out.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.col(source_col).cast("string").alias("source"),
        copies.cast("string").alias("copies"),
    ).where(F.octet_length("text") > 0)
    shards = 1 + (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // SHARD_BYTES
    # Row numbers spread repeated rows too.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(shards)))

    def pack(table: pa.Table) -> pa.Table:
        texts = [x.encode() for x in table["text"].to_pylist()]
        ids, sources, groups = (table[c].to_pylist() for c in ("doc_id", "source", "copies"))
        bits: dict[tuple[str, str], int] = {}

        def bit(kind: str, value: str | None) -> int:
            return 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))

        items = [(i, *cut) for i, text in enumerate(texts) for cut in pieces(text, capacity - len(SEPARATOR))]
        items.sort(key=lambda x: (x[1] - x[2], ids[x[0]] is None, ids[x[0]] or 0, x[1]))
        open_ones = Sequences(capacity, per_source)
        for n, (i, start, end) in enumerate(items):
            open_ones.place(n, end - start + len(SEPARATOR), bit("source", sources[i]), bit("copies", groups[i]))
        held = [[items[n] for n in x] for x in open_ones.held]
        joined = ["".join(texts[i][a:b].decode() + SEPARATOR for i, a, b in x) for x in held]
        return pa.table(
            {
                "shard": pa.array([table["shard"][0].as_py()] * len(held), pa.int64()),
                "sequence": pa.array(np.arange(len(held)), pa.int32()),
                "n_bytes": pa.array([sum(b - a + len(SEPARATOR) for _, a, b in x) for x in held], pa.int64()),
                "doc_ids": pa.array([[ids[i] for i, _, _ in x] for x in held], pa.list_(pa.int64())),
                "starts": pa.array([[a for _, a, _ in x] for x in held], pa.list_(pa.int64())),
                "text": pa.array(joined, pa.string()),
            }
        )

    return dealt.groupBy("shard").applyInArrow(pack, RESULT)


def same_text(text_col: str = "text") -> Column:
    """Groups of exact copies."""
    return F.xxhash64(text_col)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 16 KiB from all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"), same_text())
