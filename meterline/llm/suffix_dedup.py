"""Remove long byte strings that occur more than once in a corpus.

A byte goes if any string of ``length`` bytes around it also starts anywhere
else, in the same text or another.  In suffix order such strings are
neighbours with a common extension of at least ``length``.  Sorting every
suffix of a large corpus would move many times its size, so the order is
built for as few suffixes as decide the result:

1. Each string chooses one shorter gram inside it by hash, at the same place
   wherever the string occurs.  Equal strings meet through equal grams.
2. The surroundings of equal grams are compared by prefix hashes.  Where all
   copies agree, or a gram stands alone, everything is settled.
3. Only where surroundings differ are single suffixes sorted, by the hash of
   their first ``length`` bytes: a sorted run for each block of texts, merged
   over all blocks.  Equal neighbours are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import blocks as bl
from meterline.llm.rows import extended_batch, extended_schema
from meterline.llm.textcodes import BYTE_CODES, PrefixHashes, covered, cut_texts, mixed, text_buffer
from meterline.sources.tables import read_table

LENGTH = 200
SETTLED, SORT = 1, 2


class _Block:
    """One block's texts with the grams that stand for their strings of ``length`` bytes."""

    def __init__(self, payload: bytes, text_col: str, length: int, keep_first: bool):
        self.rows = bl.unpack(payload)
        self.text, self.offsets = text_buffer(self.rows.column(text_col))
        self.length = length
        self.keep_first = keep_first
        self.prefix = PrefixHashes(BYTE_CODES[self.text])
        gram = max(1, length // 2)
        self.chosen = bl.Selected(self.prefix, self.offsets, length, gram)
        at, text = self.chosen.at, self.chosen.text
        begin = np.maximum(at - (length - gram), self.offsets[text])
        end = np.minimum(at + length, self.offsets[text + 1])
        around = mixed(self.prefix.of(begin, end - begin) + (at - begin).astype(np.uint64))
        grams = self.prefix.of(at, gram)
        around &= ~np.uint64(1)
        order = np.lexsort((around, grams))
        g, a = grams[order], around[order]
        new = np.concatenate([[True], (g[1:] != g[:-1]) | (a[1:] != a[:-1])])[: len(g)]
        self.entry = np.empty(len(g), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.example = order[new]
        self.several = np.bincount(self.entry, minlength=len(self.example)) > 1
        self.grams, self.around = g[new], a[new] | self.several

    def suffixes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts of suffixes that must be sorted, and the hashes of their first bytes."""
        at = self.chosen.windows(np.sort(self.example[(codes & SORT) > 0]))
        return at, self.prefix.of(at, self.length)

    def removed(self, codes: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        settled = (codes[self.entry] & SETTLED) > 0
        at, hashes = self.suffixes(codes)
        _, first, entry, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        here = count[entry] > 1
        if self.keep_first:
            here = np.arange(len(at)) != first[entry]
            settled |= np.arange(len(self.entry)) != self.example[self.entry]
        again = at[(repeats[entry] > 0) | here]
        starts = np.concatenate([self.chosen.low[settled], again])
        ends = np.concatenate([self.chosen.high[settled], again]) + self.length
        return covered(len(self.text), starts, ends)


def compare_surroundings(grams: np.ndarray, around: np.ndarray, _run: np.ndarray, keep_first: bool = False) -> np.ndarray:
    """SETTLED where the same gram with the same surroundings occurs again; SORT for the first example
    of each surrounding of a gram that has several.  With ``keep_first``, only occurrences in earlier
    blocks settle an entry."""
    order = np.lexsort((around >> np.uint64(1), grams))
    g, a, several = grams[order], around[order] >> np.uint64(1), (around[order] & np.uint64(1)) > 0
    new_gram = np.concatenate([[True], g[1:] != g[:-1]])
    new = new_gram | np.concatenate([[True], a[1:] != a[:-1]])
    which = np.cumsum(new) - 1
    copies = np.bincount(which) + np.bincount(which, weights=several)
    of_gram = np.cumsum(new_gram) - 1
    kinds = np.bincount(of_gram, weights=new)
    out = np.zeros(len(g), np.uint8)
    out[order] = SETTLED * (~new if keep_first else copies[which] > 1) + SORT * (new & (kinds[of_gram] > 1))
    return out


def widen(text: np.ndarray, gone: np.ndarray) -> None:
    """Mark the other bytes of characters that lose some, in place; a character has four at most."""
    inside = (text[1:] & 0xC0) == 0x80
    for _ in range(3):
        gone[1:] |= inside & gone[:-1]
        gone[:-1] |= inside & gone[1:]


def remove_repeats(
    docs: DataFrame, text_col: str = "text", length: int = LENGTH, characters: bool = False, keep_first: bool = False
) -> DataFrame:
    """Add ``kept`` (the bytes that stay, binary) and ``removed`` (maximal byte stretches that go).

    All rows and columns stay; input columns named ``kept`` or ``removed`` are
    replaced.  Strings are judged on the input, every copy is removed, and
    matches never cross texts.  A null or empty text has no bytes; one shorter
    than ``length`` is kept whole.  Repeated rows are copies of each other.
    With ``characters``, a character that loses some bytes goes as a whole, so
    that ``kept`` is text again.  With ``keep_first``, a string stays where it
    first occurs, in the order in which Spark reads the rows.
    Memory grows with the longest single text, about 60 bytes for each of its bytes.
    """
    packed = bl.pack_blocks(docs, text_col)
    ranges = bl.range_count(packed)
    read = partial(_Block, text_col=text_col, length=length, keep_first=keep_first)

    def grams(row: dict) -> bl.Entries:
        block = read(row["payload"])
        return block.grams, block.around

    def suffixes(row: dict) -> bl.Entries:
        return np.unique(read(row["payload"]).suffixes(bl.answer_codes(row["answers"]))[1]), None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = read(row["payload"])
                gone = block.removed(bl.answer_codes(row["answers"]), bl.answer_codes(row["repeats"]))
                if characters:
                    widen(block.text, gone)
                yield extended_batch(block.rows, cut_texts(block.text, block.offsets, gone))

    compare = partial(compare_surroundings, keep_first=keep_first)
    judged = bl.merge_runs(bl.send_runs(packed, grams, ranges), compare, in_order=keep_first).checkpoint()
    told = packed.join(judged, "block", "left")
    again = bl.in_earlier_run if keep_first else bl.in_several_runs
    repeats = bl.merge_runs(bl.send_runs(told, suffixes, ranges), again, in_order=keep_first)
    told = told.join(repeats.withColumnRenamed("answers", "repeats"), "block", "left")
    return told.mapInArrow(cut, extended_schema(docs.schema, "kept binary, removed array<struct<start:long,end:long>>"))


def suffix_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeated 200-byte strings cover, with a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
