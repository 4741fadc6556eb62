"""Rank texts by quality with scores learned from pairwise preferences.

A Bradley-Terry model gives each text a score; the better text of a pair wins
with a probability that follows the difference of scores.  Scores add up over
measures of style (shares of kinds of characters, word lengths, repetition),
each cut into ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.rows import with_text_results
from meterline.llm.samples import fold
from meterline.llm.textcodes import ALL_BYTES, WHITE_SPACE, Words, small_batches
from meterline.session import scratch_path
from meterline.sources.tables import read_table

RANGES, RIDGE = 12, 1.0
#: What all preference pairs together weigh against the ridge.
PAIRS_WEIGHT = 30_000
#: Strengths are counted up to this size, in steps of 1 / STEPS to learn and 1 / FINE_STEPS for the threshold.
LIMIT, STEPS, FINE_STEPS = 20, 8, 1000
MOST_ROUNDS, CLOSE_ENOUGH = 20, 0.01
HALF_FLOATS = 1 << 16
#: Tasks that read the measures, which are small.
MOST_PARTS = 64
#: The score at which a text counts as good.
PASS_SCORE = 0.3

NEW_LINE = ALL_BYTES == 0x0A
KINDS = {
    "upper": (ALL_BYTES >= 0x41) & (ALL_BYTES <= 0x5A),
    "digit": (ALL_BYTES >= 0x30) & (ALL_BYTES <= 0x39),
    "stop": np.isin(ALL_BYTES, list(b".,;:'-")),
    "shout": np.isin(ALL_BYTES, list(b"!?")),
    "bar": np.isin(ALL_BYTES, list(b"|<>{}[]()/\\=_")),
    "symbol": np.isin(ALL_BYTES, list(b"#$%&*+@^~`\"")),
    "line": NEW_LINE,
    "other": ALL_BYTES >= 0x80,
}


def repeated_share(words: Words) -> np.ndarray:
    """The share of a text's words that came before in it."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    order = np.lexsort((words.codes, text))
    again = (words.codes[order][1:] == words.codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(words.counts)) / np.maximum(1, words.counts)


def style(column: pa.Array) -> np.ndarray:
    """Measures of each text, one row for each."""
    words, lines = Words(column, WHITE_SPACE, lower=False), Words(column, NEW_LINE, lower=False)
    size = np.diff(words.offsets)
    out = [np.log1p(size), np.log1p(words.counts), size / np.maximum(1, words.counts)]
    for kind in KINDS.values():
        before = np.concatenate([[0], np.cumsum(kind[words.text])])
        out.append(np.diff(before[words.offsets]) / np.maximum(1, size))
    out += [repeated_share(words), repeated_share(lines)]
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    twice = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    out.append(np.bincount(text[1:][twice], minlength=len(size)) / np.maximum(1, words.counts))
    return np.stack(out, axis=1).astype(np.float32)


@dataclass
class Ranking:
    """Bounds that cut each measure into ranges, a weight for each range, and the score that passes."""

    bounds: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def ranges(self, measures: np.ndarray) -> np.ndarray:
        """For each text, 1 in the range that each of its measures falls into."""
        place = (measures[:, :, None] > self.bounds[None]).sum(axis=2)
        return (place[:, :, None] == np.arange(self.bounds.shape[1] + 1)).reshape(len(measures), -1).astype(np.float64)

    def strengths(self, measures: np.ndarray) -> np.ndarray:
        return self.ranges(measures) @ self.weights

    def places(self, measures: np.ndarray, steps: int) -> np.ndarray:
        """Strengths as whole numbers from 0, ``steps`` to 1."""
        return np.rint((np.clip(self.strengths(measures), -LIMIT, LIMIT) + LIMIT) * steps).astype(np.int64)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Between 0 and 1, and PASS_SCORE at the threshold."""
        past = self.strengths(measures) - self.threshold + np.log(PASS_SCORE / (1 - PASS_SCORE))
        return 1 / (1 + np.exp(-np.clip(past, -50, 50)))


def labelled_measures(training: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, x)``: the packed measures of every labelled text.  Only these are shuffled, never texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            packed = pa.array([x.tobytes() for x in style(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], names=["doc_id", "x"])

    rows = training.select("doc_id", "text")
    measured = rows.mapInArrow(compute, f"doc_id {dict(rows.dtypes)['doc_id']}, x binary")
    chosen = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().distinct()
    path = scratch_path(training.sparkSession, "text-measures")  # read in every round, so worked out once
    measured.join(chosen, "doc_id").select("label", "x").write.parquet(path)
    return training.sparkSession.read.parquet(path).coalesce(MOST_PARTS)


def summed(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | int:
    """The sum of ``add(measures, good)`` over all rows; each task sends one array."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                measures = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.float32).reshape(batch.num_rows, -1)
                found = add(measures, batch.column("label").to_numpy() == 1)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return sum(np.frombuffer(r.total, np.float64) for r in rows.mapInArrow(compute, "total binary").collect())


def range_bounds(rows: DataFrame, width: int) -> np.ndarray:
    """Bounds that cut all texts into RANGES equal parts by each measure, to the precision of a half float."""

    def count(measures: np.ndarray, good: np.ndarray) -> np.ndarray:
        codes = np.minimum(measures, 65_000).astype(np.float16).view(np.uint16)  # in order, as no measure is negative
        return np.stack([np.bincount(codes[:, k], minlength=HALF_FLOATS) for k in range(width)]).astype(np.float64).ravel()

    upto = np.cumsum(np.reshape(summed(rows, count), (width, HALF_FLOATS)), axis=1)
    cuts = np.arange(1, RANGES) / RANGES
    codes = np.stack([np.searchsorted(x, cuts * x[-1]) for x in upto])
    return codes.astype(np.uint16).view(np.float16).astype(np.float32)


def strength_counts(rows: DataFrame, model: Ranking, steps: int) -> np.ndarray:
    """How many poor and good texts have each strength, in ``steps`` to 1 from -LIMIT to LIMIT."""
    size = 2 * LIMIT * steps + 1

    def count(measures: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.bincount(model.places(measures, steps) + size * good, minlength=2 * size).astype(np.float64)

    return summed(rows, count).reshape(2, size)


def improved(rows: DataFrame, model: Ranking) -> np.ndarray:
    """Weights after one step of Newton's method on the loss over all pairs of a good and a poor text.

    A text's share in the slope and the curve depends only on its strength and on how
    many texts of the other kind have each strength, so no pairs are formed.
    """
    poor, good = strength_counts(rows, model, STEPS)
    n, size = len(model.weights), len(good)
    strength = np.arange(size) / STEPS - LIMIT
    lose = 1 / (1 + np.exp(np.clip(strength[:, None] - strength[None], -50, 50)))  # a good text, by row, against a poor one
    bend = lose * (1 - lose)
    slopes, curves = np.stack([-(good @ lose), lose @ poor]), np.stack([good @ bend, bend @ poor])

    def add(measures: np.ndarray, is_good: np.ndarray) -> np.ndarray:
        x, place, kind = model.ranges(measures), model.places(measures, STEPS), is_good.astype(int)
        by_strength = np.zeros((2 * size, n))
        np.add.at(by_strength, place + size * kind, x)
        return np.concatenate([slopes[kind, place] @ x, ((x * curves[kind, place][:, None]).T @ x).ravel(), by_strength.ravel()])

    slope, curve, by_strength = np.split(summed(rows, add), [n, n + n * n])
    of_poor, of_good = by_strength.reshape(2, size, n)
    across = of_good.T @ bend @ of_poor
    weight = PAIRS_WEIGHT / (good.sum() * poor.sum())
    curve = weight * (curve.reshape(n, n) - across - across.T) + RIDGE * np.eye(n)
    return model.weights + np.linalg.solve(curve, weight * slope - RIDGE * model.weights)


def fit_ranking(rows: DataFrame) -> Ranking:
    """Learn from every pair of a good and a poor text by logistic loss on the difference.

    The threshold is the quantile of strengths that leaves as many texts above it as
    are good.  Without texts of both kinds every text scores alike.
    """
    width = style(pa.array([""])).shape[1]
    model = Ranking(np.zeros((width, RANGES - 1), np.float32), np.zeros(width * RANGES))
    kinds = {r.good: r["count"] for r in rows.groupBy((F.col("label") == 1).alias("good")).count().collect()}
    if len(kinds) < 2:
        return model
    model.bounds = range_bounds(rows, width)
    for _ in range(MOST_ROUNDS):
        before, model.weights = model.weights, improved(rows, model)
        if np.abs(model.weights - before).max() < CLOSE_ENOUGH:
            break
    upto = np.cumsum(strength_counts(rows, model, FINE_STEPS).sum(axis=0))
    near = np.clip(kinds[False] + np.arange(3), 1, upto[-1])  # the last text below, and two above
    model.threshold = float(np.searchsorted(upto, near).mean() / FINE_STEPS - LIMIT)
    return model


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from PASS_SCORE on) to the rows of ``docs``.

    ``training`` has doc_id and text, ``labels`` doc_id and label (1 good, 0
    poor; null doesn't count); all of them are learned from.  A null text is
    scored as an empty one.  Input columns named as the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_ranking(labelled_measures(training, labels)))

    def results(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores = shared.value.scores(style(batch.column(text_col)))
        return {"score": pa.array(scores), "predicted": pa.array((scores >= PASS_SCORE).astype(np.int32))}

    return with_text_results(docs, text_col, "score double, predicted int", results)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = score_quality(docs, docs, labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
