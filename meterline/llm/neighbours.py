"""Find the nearest vectors of many queries by cross-polytope hashing.

Fast pseudo-rotations (random signs and Hadamard transforms) turn unit
vectors; a vector's bucket in a table is the signed axis nearest to it after
the table's rotation.  A query probes several axes of each table, and rows in
those buckets are ranked by their exact distance.  Queries go to the rows in
blocks of bounded size, and each task returns only its nearest rows, so no
bucket is gathered anywhere, however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import checkpoint_root
from meterline.sources.tables import read_table

#: Over 0.9 of the true ten nearest are found where these lie at 65 degrees, among 50,000 vectors of 64 dimensions.
TABLES, PROBES = 24, 3
NEAREST = 10
#: Queries that every task holds at a time, and rows compared at a time.
QUERY_BLOCK, ROW_BLOCK = 4096, 2048
RESULT = "query_id long, vec_id long, score double"


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors after the pseudo-rotation of a table, padded to a power of two."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size), np.float32)
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([17, table]).choice(np.array([-1, 1], np.float32), (3, size))
    for flip in signs:
        x *= flip
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
    return x


def buckets(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector."""
    x = rotated(vectors, table)
    axis = np.argpartition(-np.abs(x), min(probes, x.shape[1]) - 1, axis=1)[:, :probes]
    return 2 * axis + (np.take_along_axis(x, axis, axis=1) < 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


class Queries:
    """A block of queries with the buckets that each probes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        axes = 2 << max(1, int(vectors.shape[1] - 1).bit_length())
        self.probed = np.zeros((TABLES, axes, len(ids)), bool)
        for t in range(TABLES):
            found = buckets(unit(vectors), t, PROBES)
            self.probed[t, found, np.arange(len(ids))[:, None]] = True

    def compare(self, ids: np.ndarray, vectors: np.ndarray, everywhere: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries, ids and distances of the rows that share a probed bucket, or of all rows."""
        share = np.full((len(ids), len(self.ids)), everywhere)
        if not everywhere:
            turned = unit(vectors)
            for t in range(TABLES):
                share |= self.probed[t][buckets(turned, t, 1)[:, 0]]
        share &= ids[:, None] != self.ids[None]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for q in np.flatnonzero(share.any(axis=0)):
            rows = np.flatnonzero(share[:, q])
            out.append((np.full(len(rows), q), ids[rows], np.sqrt(((vectors[rows] - self.vectors[q]) ** 2).sum(axis=1))))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, nearest: int) -> tuple[np.ndarray, ...]:
    """The nearest rows of each query, each id once, ties to the smaller id."""
    order = np.lexsort((score, ids, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.concatenate([[True], (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])])[: len(ids)]
    query, ids, score = query[new], ids[new], score[new]
    order = np.lexsort((ids, score, query))
    query, ids, score = query[order], ids[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < nearest
    return query[keep], ids[keep], score[keep]


def nearest_vectors(rows: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows of each query, by Euclidean distance.

    Both inputs have vec_id and embedding.  A row is no neighbour of a query
    with its own id.  Vectors that are null or zero, or that hold null or
    non-finite components, take no part; nor do rows without an id or whose
    number of components is not the queries' largest.  Of rows that share an
    id the nearest counts; of queries that share one, the first by content.
    A query whose buckets hold fewer than ``nearest`` rows is compared with all;
    other neighbours missing from every probed bucket are not found.
    """
    usable = F.expr("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)")
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    rows, queries = rows.select(*columns).where(usable), queries.select(*columns).where(usable)
    size = queries.agg(F.max(F.size("embedding"))).first()[0]
    rows = rows.where(F.size("embedding") == F.lit(size))
    queries = queries.where(F.size("embedding") == F.lit(size)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    checkpoint_root(rows.sparkSession)
    found = _search_all(rows, queries, nearest).checkpoint()
    complete = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= nearest)
    short = queries.join(complete, F.col("vec_id") == F.col("query_id"), "left_anti").checkpoint()
    if not short.isEmpty():
        found = found.union(_search_all(rows, short, nearest, everywhere=True))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_all(rows: DataFrame, queries: DataFrame, nearest: int, everywhere: bool = False) -> DataFrame:
    """Each task's nearest rows of each query, by blocks of queries."""
    blocks = 1 + queries.count() // QUERY_BLOCK
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return reduce(DataFrame.union, [_search(rows, queries.where(part == k), nearest, everywhere) for k in range(blocks)])


def _search(rows: DataFrame, block: DataFrame, nearest: int, everywhere: bool) -> DataFrame:
    found = block.collect()
    ids = np.array([r.vec_id for r in found], np.int64)
    shared = rows.sparkSession.sparkContext.broadcast((ids, np.array([r.embedding for r in found], np.float64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        if not len(ids):
            return
        queries = Queries(ids, vectors)
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            for first in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(first, ROW_BLOCK)
                values = part.column("embedding").flatten().to_numpy().reshape(part.num_rows, -1)
                near = queries.compare(part.column("vec_id").to_numpy(), values, everywhere)
                held = best(*(np.concatenate(x) for x in zip(held, near, strict=True)), nearest)
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, RESULT)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 100 == 0))
