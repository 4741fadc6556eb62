"""Group near-duplicate documents by the overlap of their word shingles.

1. Circulant MinHash gives each document a signature from two permutations.
   Documents with the same set of shingles are one node from here on.
2. Documents that share a band of their signatures are candidates.  Each band
   links its documents to one of them, so a band that a third of the corpus
   shares costs one link for each document, not one for each pair.
3. Within each group of candidates, full shingle sets are compared through an
   index of shingles, and the links that reach the similarity give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.rows import with_text_results
from meterline.llm.textcodes import BASE, WHITE_SPACE, U, Words, gram_codes, mixed, small_batches
from meterline.session import checkpoint_root
from meterline.sources.tables import read_table

#: Similarity in hundredths, so that the comparison is exact.
SHINGLE_WORDS, SIMILARITY = 5, 80
#: A pair at similarity 0.8 shares no band with probability (1 - 0.8**4)**24, about 3 in a million.
BANDS, BAND_ROWS = 24, 4
UNIVERSE = 1 << 20
#: Larger groups of candidates are compared in pairs of parts.
PART_NODES = 8192


class ShingleSets:
    """The distinct shingles of each text of a batch, end to end: text i has codes[offsets[i]:offsets[i + 1]], sorted."""

    def __init__(self, column: pa.Array, size: int):
        words = Words(column, WHITE_SPACE, lower=True)
        counts = words.counts
        text = np.repeat(np.arange(len(counts)), counts)
        codes = gram_codes(words.codes, size)
        inside = text[size - 1 :] == text[: len(codes)] if len(codes) else np.zeros(0, bool)
        codes, text = codes[inside], text[: len(inside)][inside]
        # A text of fewer words is one shingle; its length keeps it apart from longer ones.
        short = [i for i in np.flatnonzero((counts > 0) & (counts < size))]
        whole = [gram_codes(words.codes[words.first[i] : words.first[i + 1]], int(counts[i]))[0] ^ U(counts[i]) for i in short]
        codes = np.concatenate([codes, np.array(whole, U)])
        text = np.concatenate([text, np.array(short, np.int64)])
        order = np.lexsort((codes, text))
        codes, text = codes[order], text[order]
        new = np.concatenate([[True], (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])])[: len(codes)]
        self.codes, self.text = codes[new], text[new]
        self.offsets = np.searchsorted(self.text, np.arange(len(counts) + 1))


def circulant_minhash(sets: ShingleSets, size: int) -> np.ndarray:
    """``size`` MinHash coordinates for each text, from two permutations only.

    The first permutation places each shingle in the universe; coordinate k
    takes the smallest value that the second one, shifted by k places, gives
    to the text's shingles.
    """
    n = len(sets.offsets) - 1
    out = np.full((n, size), UNIVERSE, np.uint32)
    ranks = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
    shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:size]]), size)
    place = (mixed(sets.codes * U(BASE)) >> U(44)).astype(np.int64)
    step = 1 << 14
    for first in range(0, len(place), step):
        text = sets.text[first : first + step]
        begins = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1])
        least = np.minimum.reduceat(shifted[place[first : first + step]], begins, axis=0)
        out[text[begins]] = np.minimum(out[text[begins]], least)
    return out


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, shingles, bands): ``shingles`` is a digest of the whole set, null if it is empty."""

    def results(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = ShingleSets(batch.column("text"), shingle_words)
        sizes = np.diff(sets.offsets)
        sums = [np.concatenate([[U(0)], np.cumsum(mixed(sets.codes * U(k)))]) for k in (BASE, BASE + 2)]
        digest = np.stack([x[sets.offsets[1:]] - x[sets.offsets[:-1]] for x in sums], axis=1)
        rows = circulant_minhash(sets, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS).astype(U)
        bands = np.zeros(rows.shape[:2], U) + np.arange(1, BANDS + 1, dtype=U)
        for k in range(BAND_ROWS):
            bands = mixed((bands + rows[:, :, k]) * U(BASE))
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
        return {
            "n_shingles": pa.array(sizes.astype(np.int64)),
            "shingles": pa.array([x.tobytes() if n else None for x, n in zip(digest, sizes)], pa.binary()),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.view(np.int64).ravel())),
        }

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return with_text_results(rows, "text", "n_shingles long, shingles binary, bands array<long>", results).drop("text")


def similar_nodes(nodes: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all nodes of a group that similar sets connect; at most one for each node.

    Each set meets only sets that share a shingle with it.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        common = np.zeros(i, np.int64)
        for k in shingle[begin[i] : begin[i + 1]]:
            with_it = holders[first[k] : first[k + 1]]
            common[with_it[: np.searchsorted(with_it, i)]] += 1
        alike = np.flatnonzero(100 * common >= percent * (sizes[:i] + sizes[i] - common))
        if len(alike):
            joined = np.unique(root[alike])
            least = min(int(joined[0]), i)
            root[np.isin(root[:i], joined).nonzero()[0]] = least
            root[i] = least
    least_node: dict[int, int] = {}
    for i, node in enumerate(nodes):
        r = int(root[i])
        least_node[r] = min(node, least_node.get(r, node))
    for i, node in enumerate(nodes):
        if node != least_node[int(root[i])]:
            yield node, least_node[int(root[i])]


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked if their sets of word shingles overlap by ``percent``
    of their union; component_id is the smallest id that links reach, and the
    document with that id is kept.  A text of fewer words is one shingle; one
    without words, or null, is linked with nothing.  Rows that share an id
    count as linked.  A row without an id is linked with nothing, has a null
    component_id and is kept.  Other columns of ``docs`` play no part.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, id_col, text_col, shingle_words).checkpoint()
    known = signed.where("shingles IS NOT NULL AND doc_id IS NOT NULL")
    # One node for each distinct set; documents without a copy need no second look at their bands.
    node_of = known.groupBy("shingles").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    nodes = known.join(node_of, "shingles").where("doc_id = node").select("node", F.explode("bands").alias("band"))
    hubs = nodes.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    candidates = nodes.join(hubs, "band").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    same_id = known.groupBy("doc_id").agg(F.min("shingles").alias("x"), F.max("shingles").alias("y")).where("x <> y")
    groups = components(candidates).checkpoint()
    links = compare_groups(docs, groups, id_col, text_col, shingle_words, percent)
    # An id with several texts joins their nodes.
    shared = known.join(same_id, "doc_id").join(node_of, "shingles").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    roots = components(links.union(shared))
    found = signed.join(node_of, "shingles", "left").join(roots, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def compare_groups(
    docs: DataFrame, groups: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int
) -> DataFrame:
    """Links (a, b) between the nodes of each group whose full shingle sets are similar enough.

    A group of more than PART_NODES nodes is cut into parts, and each pair of
    parts is one task, so memory stays bounded while every pair is compared.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / PART_NODES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = (
        groups.join(sizes, "root")
        .select("node", "root", part.alias("part"), other.alias("other"))
        .select("node", "root", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    )

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = ShingleSets(batch.column("text"), shingle_words)
            held = [x.tobytes() for x in np.split(sets.codes, sets.offsets[1:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held, pa.binary())], names=["node", "codes"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = texts.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = wanted.mapInArrow(shingle_sets, "node long, codes binary")

    def link(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x.as_py(), U) for x in table["codes"]]
        found = list(similar_nodes(table["node"].to_pylist(), codes, percent))
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return sets.join(placed, "node").groupBy("root", "p", "q").applyInArrow(link, "a long, b long")


def near_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)
