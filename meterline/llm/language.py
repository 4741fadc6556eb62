"""Tell the language of texts by the byte n-grams they hold.

Two texts are as similar as their sets of n-grams of one to four bytes
overlap (a blended spectrum kernel on presence).  Ridge regression for each
language runs on the kernel against a few landmark texts (Nystroem).  The
kernel is an inner product of presence vectors, so landmarks and regression
fold into one matrix, and texts are scored by matrix products in batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.rows import with_text_results
from meterline.llm.samples import fold, labelled_features
from meterline.llm.textcodes import BYTE_CODES, LOWER_CASE, gram_codes, text_buffer
from meterline.sources.tables import read_table

GRAM_BYTES = (1, 2, 3, 4)
BITS = 14
ROWS = 512
#: Training texts of each language, and landmarks among all of them.
TEXTS_PER_LANGUAGE, LANDMARKS, RIDGE = 1000, 300, 1e-2
UNDETERMINED = "und"


def gram_presence(column: pa.Array) -> np.ndarray:
    """One row for each text: 1 at the hashed place of every n-gram it holds."""
    raw, offsets = text_buffer(column)
    codes = BYTE_CODES[LOWER_CASE[raw]]
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    found = np.zeros((len(column), 1 << BITS), np.uint8)
    for size in GRAM_BYTES:
        grams = gram_codes(codes, size)
        inside = text[: len(grams)] == text[size - 1 :] if len(grams) else slice(0)
        place = (grams >> np.uint64(64 - BITS)).astype(np.int64)
        found.ravel()[(text[: len(grams)] * (1 << BITS) + place)[inside]] = 1
    return found


def unit_rows(present: np.ndarray) -> np.ndarray:
    x = present.astype(np.float32)
    return x / np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))


def packed_presence(column: pa.Array) -> list[bytes]:
    parts = (gram_presence(column.slice(i, ROWS)) for i in range(0, len(column), ROWS))
    return [np.packbits(x).tobytes() for part in parts for x in part]


def fit_languages(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and a matrix that maps a text's unit presence vector to a score for each."""
    packed, langs = labelled_features(docs, labels, TEXTS_PER_LANGUAGE, packed_presence)
    if not packed:
        return [], np.zeros((1 << BITS, 0), np.float32)
    x = unit_rows(np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1))
    names = sorted(set(langs.tolist()))
    y = (langs[:, None] == np.array(names)[None]).astype(np.float64)
    marks = x[np.random.default_rng(5).permutation(len(x))[:LANDMARKS]]
    to_marks = (x @ marks.T).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    weight = 1 / y.sum(axis=0)[y.argmax(axis=1)]  # languages count alike
    left = to_marks.T @ (to_marks * weight[:, None]) + RIDGE * among / len(names) + 1e-6 * np.eye(len(marks))
    return names, (marks.T @ np.linalg.solve(left, to_marks.T @ (y * weight[:, None]))).astype(np.float32)


def identify_language(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to the rows of ``docs``.

    ``training`` holds doc_id, text and label; rows with a null label don't
    count.  A text that is null or has no letter gets ``und`` and score 0, and
    so does every text if there is nothing to learn from.  Input columns named
    as the results are replaced.
    """
    names, matrix = fit_languages(training, training.select("doc_id", "label"))
    shared = docs.sparkSession.sparkContext.broadcast((names, matrix))

    def results(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        names, matrix = shared.value
        column = batch.column(text_col)
        parts = [unit_rows(gram_presence(column.slice(i, ROWS))) @ matrix for i in range(0, len(column), ROWS)]
        scores = np.concatenate(parts)
        known = [bool(names) and any(c.isalpha() for c in x or "") for x in column.to_pylist()]
        best = scores.argmax(axis=1) if names else np.zeros(len(column), int)
        top = np.clip(scores.max(axis=1, initial=0), 0, 1)
        return {
            "lang_pred": pa.array([names[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)], pa.string()),
            "score": pa.array(np.where(known, top, 0.0).astype(np.float64)),
        }

    return with_text_results(docs, text_col, "lang_pred string, score double", results)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    training = docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("label"))
    found = identify_language(docs.select("doc_id", "text"), training)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
