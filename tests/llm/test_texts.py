"""Token counts, benchmark passages, packing and classifiers.  All texts are made up for these tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm import decontamination, language, packing, quality, toxicity
from meterline.llm.decontamination import find_benchmark_passages
from meterline.llm.token_counts import TokenCounter, count_tokens, read_cache


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_counted_apart_add_up(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        count = TokenCounter(file.read())
    r = random.Random(1)
    parts = [" ", " ", "\n", "\t", "a", "the", "é", "!", "1", "'s", "<|endoftext|>", "\x1c", "　", "中", "🙂"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(12))) for _ in range(5000)]
    assert count(texts) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_cache_is_used_and_extended(spark, scratch, tokenizer_file):
    cache = f"{scratch}/counts"
    rows = spark.createDataFrame([(1, "one two"), (2, "one two"), (None, None), (3, "")], "doc_id long, text string")
    first = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(rows, tokenizer_file, cache).collect()}
    assert first == {1: (7, 2), 2: (7, 2), None: (0, 0), 3: (0, 0)}
    assert read_cache(spark, cache).count() == 2
    more = rows.union(spark.createDataFrame([(4, "three")], rows.schema))
    assert count_tokens(more, tokenizer_file, cache).count() == 5
    assert read_cache(spark, cache).count() == 3


@pytest.mark.parametrize("pass_bytes", [8 << 20, 10])
def test_benchmark_passages(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    items = spark.createDataFrame([(7, "One two, three four!"), (8, "six SEVEN"), (9, None), (10, "?!"), (None, "no id here"), (None, "one two three")], "item_id long, text string")
    texts = [(1, "x one TWO three; y"), (2, "a six seven b"), (3, "one two"), (4, None), (5, "two three four, six-seven"), (6, "so no id here")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, items int")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.clean) for r in find_benchmark_passages(docs, items, window=3).collect()}
    assert got == {
        1: (5, 3, ["7"], "x ; y"),
        2: (4, 2, ["8"], "a  b"),
        3: (2, 0, [], "one two"),
        4: (0, 0, [], None),
        5: (5, 5, ["7", "8"], ""),
        6: (4, 3, [], "so "),
    }
    assert find_benchmark_passages(docs.limit(0), items).count() == 0


def test_packing_keeps_every_byte_and_the_rules(spark):
    r = random.Random(2)
    texts = ["é" * r.randrange(200) + str(i % 90) for i in range(300)] + ["long " * 300, "", None]
    rows = [(i, t, r.choice(["a", "a", "b", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = packing.pack_documents(docs, packing.same_text(), capacity=500, per_source=2).collect()
    pieces: dict[int, dict[int, str]] = {}
    for s in found:
        assert s.n_bytes == len(s.text.encode()) <= 500
        for i, start, text in zip(s.doc_ids, s.starts, s.text.split("\n"), strict=False):
            pieces.setdefault(i, {})[start] = text
        sources = [rows[i][2] for i in s.doc_ids]
        assert max(sources.count("a"), sources.count("b")) <= 2
        assert len({texts[i] for i in s.doc_ids}) == len(s.doc_ids)
    assert {i: "".join(x[k] for k in sorted(x)) for i, x in pieces.items()} == {i: t for i, t in enumerate(texts) if t}


def accuracy(found, truth: str, guess: str) -> float:
    rows = [r for r in found.where("held_out").collect() if r[truth] is not None]
    return sum(r[truth] == r[guess] for r in rows) / len(rows)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    assert accuracy(language.language_job(spark, folder).join(docs, "doc_id"), "lang", "lang_pred") > 0.98
    assert accuracy(quality.quality_job(spark, folder).join(labels, "doc_id"), "quality", "predicted") > 0.93
    assert accuracy(toxicity.toxicity_job(spark, folder).join(labels, "doc_id"), "toxic", "predicted") > 0.93


def test_classifiers_take_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    none = docs.limit(0).selectExpr("doc_id", "text", "'en' AS label")
    assert {r.lang_pred for r in language.identify_language(docs, none).collect()} == {"und"}
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert all(0 <= r.score <= 1 for r in score(docs, docs, labels).collect())
        assert score(docs.limit(0), docs, labels).count() == 0


def test_quality_measures_of_empty_text():
    assert (quality.style(pa.array([None, ""], pa.string())) == 0).all()


def test_ranking_learns_from_every_pair(spark):
    """At the weights found, the loss over all pairs of a good and a poor text is flat."""
    r = np.random.default_rng(5)
    good = np.arange(400) % 4 > 0
    measures = r.random((400, quality.style(pa.array([""])).shape[1])).astype(np.float32)
    measures[:, 0] += good * r.random(400)
    rows = [(int(g), bytearray(x.tobytes())) for g, x in zip(good, measures, strict=True)]
    model = quality.fit_ranking(spark.createDataFrame(rows, "label int, x binary"))
    x, strength = model.ranges(measures), model.strengths(measures)
    lose = 1 / (1 + np.exp(strength[good][:, None] - strength[~good][None]))
    pull = lose.sum(axis=1) @ x[good] - lose.sum(axis=0) @ x[~good]
    slope = quality.PAIRS_WEIGHT / lose.size * pull - quality.RIDGE * model.weights
    assert np.abs(slope).max() < 0.002 * quality.PAIRS_WEIGHT
    assert abs((model.scores(measures) >= quality.PASS_SCORE).sum() - good.sum()) <= 2
