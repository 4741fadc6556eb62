"""Remove word passages that an earlier document already holds.

Each document is parsed relative to the documents before it, as relative
Lempel-Ziv compression does: a factor is a stretch of words that the
reference holds, extended greedily as long as the next passage is known too.
Factors of at least ``window`` words are duplicates.  The reference index is
spread over blocks of documents and compared by sorted runs of passage
hashes, so no document meets every block.

Passages whose short word gram occurs only once in the corpus can't repeat;
only the others are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import blocks as bl
from meterline.llm.rows import extended_batch, extended_schema
from meterline.llm.textcodes import WHITE_SPACE, PrefixHashes, Words, covered
from meterline.sources.tables import read_table

WINDOW = 13
SIGN = np.uint64(1 << 63)


class _Block:
    """One block's documents with the grams that stand for their passages of ``window`` words."""

    def __init__(self, payload: bytes, id_col: str, text_col: str, window: int):
        self.rows = bl.unpack(payload)
        self.words = Words(self.rows.column(text_col), WHITE_SPACE, lower=False)
        self.window = window
        self.prefix = PrefixHashes(self.words.codes)
        gram = (window + 1) // 2 - 1 or 1
        self.chosen = bl.Selected(self.prefix, self.words.first, window, gram)
        grams = self.prefix.of(self.chosen.at, gram)
        self.grams, self.entry, count = np.unique(grams, return_inverse=True, return_counts=True)
        self.several = count > 1
        # Order-preserving unsigned ids; a document without an id comes after all others.
        ids = pc.fill_null(self.rows.column(id_col).cast(pa.int64()), np.iinfo(np.int64).max)
        self.ids = ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ SIGN

    def passages(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, documents' ids and hashes of the passages that may repeat."""
        may = ((codes > 0) | self.several)[self.entry]
        at = self.chosen.windows(may)
        sizes = (self.chosen.high - self.chosen.low + 1)[may]
        return at, np.repeat(self.ids[self.chosen.text[may]], sizes), self.prefix.of(at, self.window)

    def factors(self, codes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """True for each word inside a factor of at least ``window`` words."""
        at, ids, hashes = self.passages(codes)
        _, least, entry = first_holders(hashes, ids)
        known = (earlier[entry] > 0) | (ids > least[entry])
        return covered(len(self.words.codes), at[known], at[known] + self.window)


def first_holders(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the smallest id that has each, and each hash's place among them."""
    distinct, entry = np.unique(hashes, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, entry, ids)
    return distinct, least, entry


def remove_known_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by one space).

    A word goes if a passage of ``window`` words around it also starts in a
    document with a smaller id.  All rows and columns stay; input columns with
    a result's name are replaced.  Passages are judged on the input.  A null
    text has no words, as an empty one; a text shorter than ``window`` words
    stays.  Rows that share an id keep their common passages; a row without an
    id counts as later than all others.
    """
    packed = bl.pack_blocks(docs, text_col)
    ranges = bl.range_count(packed)
    read = partial(_Block, id_col=id_col, text_col=text_col, window=window)

    def passages(row: dict) -> bl.Entries:
        _, ids, hashes = read(row["payload"]).passages(bl.answer_codes(row["answers"]))
        return first_holders(hashes, ids)[:2]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = read(row["payload"])
                gone = block.factors(bl.answer_codes(row["answers"]), bl.answer_codes(row["earlier"]))
                yield extended_batch(block.rows, join_words(block.words, ~gone))

    grams = bl.send_runs(packed, lambda row: (read(row["payload"]).grams, None), ranges)
    told = packed.join(bl.merge_runs(grams, bl.in_several_runs).checkpoint(), "block", "left")
    earlier = bl.merge_runs(bl.send_runs(told, passages, ranges), bl.smaller_elsewhere)
    told = told.join(earlier.withColumnRenamed("answers", "earlier"), "block", "left")
    return told.mapInArrow(cut, extended_schema(docs.schema, "n_words long, n_removed long, kept string"))


def join_words(words: Words, stay: np.ndarray) -> dict[str, pa.Array]:
    """Counts, and the words that stay of each text, joined by one space."""
    starts, ends = words.starts[stay], words.ends[stay]
    left = np.concatenate([[0], np.cumsum(stay)])[words.first]
    sizes = ends - starts + 1
    at = bl.stretches(starts, ends + 1)
    joined = np.concatenate([words.text, [0x20]]).astype(np.uint8)[at]
    gaps = np.cumsum(sizes)
    joined[gaps - 1] = 0x20
    last = left[1:][np.diff(left) > 0] - 1
    keep = np.ones(len(joined), bool)
    keep[gaps[last] - 1] = False
    ends_of = np.concatenate([[0], gaps])[left]
    offsets = np.concatenate([[0], np.cumsum(keep)])[ends_of].astype(np.int32)
    kept = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined[keep])])
    return {"n_words": pa.array(words.counts), "n_removed": pa.array(words.counts - np.diff(left)), "kept": kept}


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that 13-word passages of earlier documents cover, with a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_known_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
