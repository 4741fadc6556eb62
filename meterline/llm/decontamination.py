"""Find and cut passages of benchmark items in documents.

The normalised word windows of all benchmark items form a hash set that every
task holds.  Tasks slide over the documents' words, look windows up by hash
and compare the words of each hit.  A benchmark too large for one set is
taken in several passes.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.rows import with_text_results
from meterline.llm.textcodes import NOT_ALPHANUMERIC, U, Words, covered, cut_texts, gram_codes, text_buffer
from meterline.session import checkpoint_root
from meterline.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text that one pass holds; its windows take some twenty times as much memory.
PASS_BYTES = 8 << 20
RESULTS = "n_words long, n_hit long, items array<string>, clean string"


class WindowSet:
    """Windows of benchmark items by their number of words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        codes: dict[int, set[int]] = defaultdict(set)
        words = Words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        for i, (item, _) in enumerate(items):
            first, last = words.first[i], words.first[i + 1]
            length = min(size, int(last - first))
            if length:
                codes[length].update(gram_codes(words.codes[first:last], length).tolist())
                for k in range(first, last - length + 1):
                    self.items[window_words(words, k, length)].add(item)
        self.codes = {length: np.array(sorted(x), U) for length, x in codes.items()}
        self.marks = {}
        for length, x in self.codes.items():
            self.marks[length] = np.zeros(1 << 20, bool)
            self.marks[length][(x >> U(44)).astype(np.int64)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, list[set[str | None]]]:
        """True for each word inside a known window, and the items found in each text."""
        starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        found: list[set[str | None]] = [set() for _ in words.counts]
        for length, known in self.codes.items():
            codes = gram_codes(words.codes, length)
            at = np.flatnonzero(self.marks[length][(codes >> U(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(known, codes[at]), len(known) - 1)
            at = at[known[place] == codes[at]]
            text = np.searchsorted(words.first, at, side="right") - 1
            sure = []
            for k, i in zip(at.tolist(), text.tolist(), strict=True):
                items = self.items.get(window_words(words, k, length)) if k + length <= words.first[i + 1] else None
                if items:
                    sure.append(k)
                    found[i] |= items
            starts.append(np.array(sure, np.int64))
            ends.append(starts[-1] + length)
        return covered(len(words.codes), np.concatenate(starts), np.concatenate(ends)), found


def window_words(words: Words, first: int, length: int) -> bytes:
    """The normalised words of a window, joined by one space."""
    return b" ".join(words.text[words.starts[k] : words.ends[k]].tobytes() for k in range(first, first + length))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add n_words, n_hit, items and clean to the rows of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  A word is hit if it lies in ``window`` consecutive words that
    a benchmark item has too; an item of fewer words is one window.  ``items``
    are the ids found, as strings; ``clean`` is the text without the stretches
    from the first to the last byte of adjoining hit words, and the very same
    text where nothing is hit.  All rows and columns stay; input columns with
    a result's name are replaced.  Null texts have no words.  Items without words
    are passed over, those without an id hit words but are not listed, and an
    empty benchmark hits nothing.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words")).dropna(subset="words")
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    out = docs
    for k in range(passes):
        part = [tuple(x) for x in items.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k).collect()]
        out = _one_pass(out.checkpoint() if k else out, part, text_col, window, again=k > 0)
    return out.drop("_hit")


def _one_pass(docs: DataFrame, items: list[tuple[str | None, str]], text_col: str, window: int, again: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    held: list[WindowSet] = []

    def results(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not held:
            held.append(WindowSet(shared.value, window))
        words = Words(batch.column(text_col), NOT_ALPHANUMERIC, lower=True)
        hit, found = held[0].hits(words)
        if again:
            hit |= np.frombuffer(b"".join(batch.column("_hit").to_pylist()), bool)
            found = [x | set(y) for x, y in zip(found, batch.column("items").to_pylist(), strict=True)]
        joined = hit[:-1] & hit[1:]
        text = np.repeat(np.arange(batch.num_rows), words.counts)
        ends = words.ends.copy()
        ends[:-1] = np.where(joined & (text[:-1] == text[1:]), words.starts[1:], ends[:-1])
        gone = covered(len(words.text), words.starts[hit], ends[hit])
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
        kept = cut_texts(text_buffer(batch.column(text_col))[0], words.offsets, gone)["kept"].cast(pa.string())
        clean = pc.if_else(pc.is_valid(batch.column(text_col)), kept, None)
        cuts = np.split(hit, words.first[1:-1])
        return {
            "n_words": pa.array(words.counts),
            "n_hit": pa.array(n_hit),
            "items": pa.array([sorted(x - {None}) for x in found], pa.list_(pa.string())),
            "clean": clean,
            "_hit": pa.array([x.tobytes() for x in cuts], pa.binary()),
        }

    return with_text_results(docs, text_col, f"{RESULTS}, _hit binary", results)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
