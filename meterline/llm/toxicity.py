"""Score the toxicity of texts by weak supervision.

1. Many weak voters: each word of a lexicon votes "toxic" where it occurs, and
   patterns over the lexicon vote "clean" or "toxic".  The lexicon holds the
   words that mark labelled toxic texts.
2. A generative label model estimates how often each voter speaks in toxic
   and in clean texts, and which voters merely repeat each other, and gives
   each training text a probability.
3. A linear classifier on the words present learns those probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.rows import with_text_results
from meterline.llm.samples import fold, labelled_features
from meterline.llm.textcodes import NOT_ALPHANUMERIC, U, Words
from meterline.sources.tables import read_table

TEXTS_PER_LABEL = 4000
LEXICON_WORDS, LEAST_TEXTS = 200, 5
#: A word of the lexicon is so many times as frequent in toxic texts.
TIMES_AS_OFTEN = 6
ROUNDS, RIDGE = 10, 1.0


def distinct_words(column: pa.Array) -> list[np.ndarray]:
    words = Words(column, NOT_ALPHANUMERIC, lower=True)
    return [np.unique(x) for x in np.split(words.codes, words.first[1:-1])]


def build_lexicon(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Codes of the words that most surely mark toxic texts; of near copies only one text counts."""
    seen, kept = set(), []
    for i, words in enumerate(texts):
        key = words[:2].tobytes()
        if key not in seen:
            kept.append(i)
        seen.add(key)
    sizes = [len(texts[i]) for i in kept]
    codes, entry = np.unique(np.concatenate([np.zeros(0, U), *(texts[i] for i in kept)]), return_inverse=True)
    label = np.repeat(toxic[kept], sizes)
    in_toxic, in_clean = (np.bincount(entry[label == x], minlength=len(codes)) for x in (True, False))
    n_toxic, n_clean = max(1, toxic[kept].sum()), max(1, (~toxic[kept]).sum())
    share = (in_toxic + in_clean) / (n_toxic + n_clean)
    spread = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean)) + 1e-9
    surely = (in_toxic / n_toxic - in_clean / n_clean) / spread
    often = (in_toxic + 0.5) / n_toxic >= TIMES_AS_OFTEN * (in_clean + 0.5) / n_clean
    surely[(in_toxic < LEAST_TEXTS) | ~often] = 0
    best = np.argsort(-surely, kind="stable")[:LEXICON_WORDS]
    return np.sort(codes[best[surely[best] > 3]])


def word_presence(texts: list[np.ndarray], lexicon: np.ndarray) -> np.ndarray:
    return np.array([np.isin(lexicon, x, assume_unique=True) for x in texts], bool).reshape(len(texts), len(lexicon))


def cast_votes(present: np.ndarray) -> np.ndarray:
    """True where a voter speaks: a lexicon word, no such word at all, or several of them."""
    n = present.sum(axis=1)
    return np.column_stack([present, n == 0, n >= 2])


def label_model(votes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation.

    ``start`` is what is known of each text before the votes, such as an annotator's label.
    Voters that speak together more than the label explains share their weight.
    """
    toxic = start
    for _ in range(ROUNDS):
        speaks = [(votes.T @ x + 0.5) / (x.sum() + 1) for x in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, speaks[0]) - np.outer(1 - toxic, speaks[1])
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1) ** 2
        weight = 1 / np.maximum(1, together.sum(axis=1))
        said, silent = (weight * np.log(a / b) for a, b in (speaks, [1 - x for x in speaks]))
        odds = np.log(start / (1 - start)) + votes @ said + (~votes) @ silent
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(present: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities; the last weight is the constant."""
    x = np.column_stack([present, np.ones(len(present))]).astype(np.float64)
    ridge = np.diag([RIDGE] * present.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        w = w + np.linalg.solve(curve, x.T @ (target - p) - ridge @ w)
    return w


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) to the rows of ``docs``.

    ``training`` has doc_id and text, ``labels`` doc_id and label (1 toxic, 0
    clean; null doesn't count).  All words of a text count.  A null text is
    scored as an empty one.  Without toxic examples every text scores 0.
    Input columns named as the results are replaced.
    """
    found, label = labelled_features(
        training, labels, TEXTS_PER_LABEL, lambda column: [x.tobytes() for x in distinct_words(column)]
    )
    texts, toxic = [np.frombuffer(x, U) for x in found], label == 1
    lexicon = build_lexicon(texts, toxic) if len(texts) else np.zeros(0, U)
    weights = np.array([-30.0])
    if len(lexicon):
        present = word_presence(texts, lexicon)
        weights = fit_linear(present, label_model(cast_votes(present), np.where(toxic, 0.98, 0.02)))
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, weights))

    def results(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        lexicon, weights = shared.value
        words = Words(batch.column(text_col), NOT_ALPHANUMERIC, lower=True)
        total = np.full(batch.num_rows, weights[-1])
        if len(lexicon):
            place = np.minimum(np.searchsorted(lexicon, words.codes), len(lexicon) - 1)
            at = np.flatnonzero(lexicon[place] == words.codes)
            text = np.searchsorted(words.first, at, side="right") - 1
            once = np.unique(text * len(lexicon) + place[at])
            np.add.at(total, once // len(lexicon), weights[once % len(lexicon)])
        scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return {"score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))}

    return with_text_results(docs, text_col, "score double, predicted int", results)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = score_toxicity(docs, docs, toxicity_labels(spark, tables_dir))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels to learn from; a fifth of the documents is held out."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return labels.select("doc_id", F.col("toxic").alias("label"))
