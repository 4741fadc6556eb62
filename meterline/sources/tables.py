"""Table access by name under a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever file system holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def clustered(df: DataFrame, partition_col: str, *more: str) -> DataFrame:
    """Range-partition rows by the output partition column before a partitioned write.

    Each task then holds a contiguous range of partition values, so it writes
    to one or two output folders instead of all of them: the file count stays
    near the task count instead of tasks times partitions.  Range bounds come
    from a sample, so a large partition value is spread over several tasks.
    """
    return df.repartitionByRange(partition_col, *more)
