"""Adding result columns to whole rows inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from meterline.llm.textcodes import small_batches


def extended_schema(schema: StructType, added: str) -> StructType:
    """The input's columns without those that a result column replaces, then the result columns.

    Names are compared without case, as Spark resolves them.
    """
    new = _parse_datatype_string(added).fields
    taken = {f.name.lower() for f in new}
    kept = [StructField(f.name, f.dataType, True) for f in schema.fields if f.name.lower() not in taken]
    return StructType(kept + new)


def extended_batch(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The rows with result columns at the end; a result replaces an input column of its name."""
    taken = {name.lower() for name in added}
    kept = [i for i, name in enumerate(batch.schema.names) if name.lower() not in taken]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + list(added.values()),
        names=[batch.schema.names[i] for i in kept] + list(added),
    )


def with_text_results(
    rows: DataFrame, text_col: str, added: str, results: Callable[[pa.RecordBatch], dict[str, pa.Array]]
) -> DataFrame:
    """Add columns that ``results`` computes from small batches of rows; no row is dropped or moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield extended_batch(batch, results(batch))

    return rows.mapInArrow(run, extended_schema(rows.schema, added))
