"""Whitening against a full eigenvalue decomposition."""

import numpy as np
import pytest

from meterline.llm.whitening import principal_components, whiten


@pytest.mark.parametrize("size, wanted, decay", [(3, 3, 0.5), (64, 32, 0.9), (200, 12, 0.99), (300, 32, 0.97)])
def test_components_are_exact(size, wanted, decay):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = decay ** np.arange(size)
    matrix = (turn * values) @ turn.T
    found, vectors = principal_components(lambda x: matrix @ x, size, wanted)
    assert np.allclose(found, values[:wanted], rtol=0, atol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(np.abs((turn[:, :wanted] * vectors).sum(axis=0)) - 1).max() < 1e-9


def test_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    grid = table.selectExpr("vec_id", "transform(embedding, c -> floor(64 * double(c)) + 1000000) AS vector")
    rows = grid.collect()
    x = np.array([r.vector for r in rows])
    n, away = len(x), len(x) * x - x.sum(axis=0)
    covariance = away.T.astype(float) @ away / n**3
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    want = away / n @ vectors[:, :32] / np.sqrt(values[:32])
    place = {r.vec_id: i for i, r in enumerate(rows)}
    got = whiten(grid).toPandas()
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    at, component = got.vec_id.map(place).to_numpy(), got.component.to_numpy() - 1
    assert (got.deviation.to_numpy() == (away**2).sum(axis=1)[at]).all()
    assert np.allclose(got.explained, (values / values.sum())[component], rtol=1e-9)
    white = np.zeros((n, 32))
    white[at, component] = got.whitened
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-7)


def test_odd_vectors(spark):
    rows = [(1, [5, 1]), (2, [7, 1]), (2, [7, 1]), (None, [5, 1]), (3, None), (4, []), (5, [None, 2]), (6, [9])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, vector array<long>, n int")
    got = whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, round(abs(r.whitened), 9), round(r.explained, 9)) for r in got) == [
        (0, 1, 4, 16, 1.0, 1.0), (1, 1, 4, 16, 1.0, 1.0), (2, 1, 4, 16, 1.0, 1.0), (2, 1, 4, 16, 1.0, 1.0)
    ]
    for same in ("vec_id = 1", "vec_id = 2", "vec_id = 3", "vec_id > 9"):
        assert whiten(table.where(same)).count() == 0
    far = spark.createDataFrame([(1, [0, 0]), (2, [1 << 40, 0])], "vec_id long, vector array<long>")
    assert [r.deviation for r in whiten(far).collect()] == [None, None]
