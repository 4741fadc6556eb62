"""Lay a table out as a landing folder of files that a file stream replays in order."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import DataFrame


def land_in_order(df: DataFrame, folder: str, n_files: int, order: str = "seq") -> list[str]:
    """Split rows into ``n_files`` files by ranges of ``order``, oldest first.

    Each home's rows then arrive in ``order`` across batches; files get
    increasing modification times so the stream picks them up in order.
    """
    df.repartitionByRange(n_files, order).sortWithinPartitions(order).write.parquet(folder)
    files = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    base = time.time() - 10 * len(files)
    for i, f in enumerate(files):
        os.utime(f, (base + i, base + i))
    return files
