"""Scans in arrival order within a home, without one task per home.

The late-data rules look at the reading that arrived just before each row of
the same home (its ``seq`` predecessor), and at the running maximum of event
time over earlier rows.  A plain ``Window.partitionBy("home_id")`` would send
every row of a home to one task, and one busy home may hold a large share of
all rows.  Instead each home's ``seq`` line is cut into fixed-width blocks:

* block = ``seq >> block_bits``; a block holds at most ``2**block_bits``
  distinct readings of its home, whatever the data volume;
* a small per-block summary (one row per home and block) carries the value
  each block needs from the blocks before it;
* a window partitioned by ``(home_id, block)`` finishes the scan, using the
  carried value on each block's first row.

The block summary has one row per ``2**block_bits`` sequence numbers, so its
per-home window is tiny, and Spark may broadcast it when its measured size
is small.  The result equals a per-home window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_BITS = 20
BLOCK = "_arrival_block"


def _with_block(df: DataFrame, order: str, block_bits: int) -> DataFrame:
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, F.shiftright(F.col(order), block_bits))


def with_previous(
    df: DataFrame,
    value: str,
    out: str,
    key: str = "home_id",
    order: str = "seq",
    block_bits: int = DEFAULT_BLOCK_BITS,
    summary_source: DataFrame | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order``.

    ``order`` must be unique within a key.  The first row of a key gets null.
    ``summary_source`` may hold the same rows with repeated copies (equal in
    every column) not yet removed: the per-block tails do not change, so the
    summary can skip the de-duplication shuffle that ``df`` went through.
    ``keep_block`` leaves the block column in place, so a following scan over
    the same rows reuses the partitioning and order instead of shuffling.
    """
    blocked = _with_block(df, order, block_bits)
    source = blocked if summary_source is None else _with_block(summary_source, order, block_bits)
    tails = source.groupBy(key, BLOCK).agg(F.max_by(value, order).alias("_tail"))
    carry = tails.select(
        key,
        BLOCK,
        F.lag("_tail").over(Window.partitionBy(key).orderBy(BLOCK)).alias("_carry"),
    )
    w = Window.partitionBy(key, BLOCK).orderBy(order)
    return (
        blocked.join(carry, [key, BLOCK], "inner")
        .withColumn(
            out,
            F.when(F.lag(order).over(w).isNull(), F.col("_carry")).otherwise(F.lag(value).over(w)),
        )
        .drop("_carry", *([] if keep_block else [BLOCK]))
    )


def with_running_max_before(
    df: DataFrame,
    value: str,
    out: str,
    key: str = "home_id",
    order: str = "seq",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over earlier rows of the key.

    Null when no earlier row of the key has a value.  A block column left by
    ``with_previous(keep_block=True)`` is reused.
    """
    blocked = _with_block(df, order, block_bits)
    block_max = blocked.groupBy(key, BLOCK).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(key, BLOCK, F.max("_bmax").over(before).alias("_carry"))
    w = (
        Window.partitionBy(key, BLOCK)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.join(carry, [key, BLOCK], "inner")
        .withColumn(out, F.greatest(F.max(value).over(w), F.col("_carry")))
        .drop("_carry", BLOCK)
    )
