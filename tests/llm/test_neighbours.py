"""Vector search against a full comparison, and the pipeline from end to end."""

import numpy as np

import corpus_pipeline
from meterline.llm.neighbours import nearest_vectors, nearest_vectors_job


def test_recall(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found: dict[int, list] = {}
    for r in nearest_vectors_job(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in ids[ids % 100 == 0]:
        distance = np.linalg.norm(vectors - vectors[ids == q], axis=1)
        distance[ids == q] = np.inf
        hits += len(set(ids[np.lexsort((ids, distance))[:10]]) & set(found[q]))
    assert hits >= 0.9 * 10 * (ids % 100 == 0).sum()


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (2, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_vectors(table, table.limit(0)).count() == 0


def test_all_candidates_where_there_are_few(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((9, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = [(r.rank, r.vec_id) for r in nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    distance = np.linalg.norm(vectors - vectors[0], axis=1)
    assert got == [(k, int(i)) for k, i in enumerate(np.argsort(distance)[1:], 1)]


def test_stages_keep_columns_and_characters(spark, data_root):
    """Made-up documents whose columns are named like results, with characters that stand for broken ones."""
    shared = "".join(f"é{i} shared " for i in range(60))
    texts = ["\ufffd first " + shared + "\ufffd end", "second " + shared + "ü", None, "", "plain words", "plain words"]
    names = ["score", "predicted", "kept", "removed", "left", "items", "clean", "n_words", "n_hit", "_digest"]
    rows = [(i, t, 0, *[f"{n} {i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, f"{data_root}/sf0.001")
        assert got.dtypes == docs.dtypes, name
        found = {r.doc_id: r for r in got.collect()}
        assert all(tuple(r)[3:] == rows[i][3:] for i, r in found.items())
        assert set(found) == ({0, 2, 3, 4} if name == "near_duplicates" else set(range(6)))
        if name == "repeated_strings":
            assert found[0].text == texts[0]
            assert found[1].text.startswith("second") and found[1].text.endswith("ü") and len(found[1].text) < 40
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    held = {i for r in packed.collect() for i in r.doc_ids}
    assert len(held) > 0.5 * docs.count()
