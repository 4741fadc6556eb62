"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.textcodes import small_batches

Features = Callable[[pa.Array], list[bytes]]


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of a document; a document without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_features(docs: DataFrame, labels: DataFrame, per_label: int, features: Features) -> tuple[list[bytes], np.ndarray]:
    """Features and labels of at most ``per_label`` documents of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  The documents
    with the smallest hashes of their ids are taken, so a run can be repeated.
    Only features reach the driver, never texts.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.dropna().distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = pa.array(features(batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), found], names=["doc_id", "label", "x"])

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, label {dict(rows.dtypes)['label']}, x binary"
    found = sorted(rows.mapInArrow(compute, schema).collect(), key=lambda r: (r.doc_id, r.x))
    return [bytes(r.x) for r in found], np.array([r.label for r in found])
