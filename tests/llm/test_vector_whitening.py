"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from rowsmith.llm import vector_whitening

SCHEMA = "vec_id long, embedding array<float>, component string"  # component clashes with a result column


def expected(x: np.ndarray, most: int = 32):
    """Whitened rows and shares of variance, by the covariance matrix of the entries on the grid."""
    grid = np.floor(64 * x.astype(np.float64))
    near = grid - grid.mean(0)
    values, vectors = np.linalg.eigh(near.T @ near / len(x))
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    return near @ vectors / np.sqrt(values), values / np.trace(near.T @ near / len(x))


def check(rows, x: np.ndarray, ids: list[int]) -> None:
    white, shares = expected(x)
    grid = np.floor(64 * x.astype(np.float64)).astype(np.int64)
    deviation = ((len(x) * grid - grid.sum(0)) ** 2).sum(1)
    found = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(found) == len(rows) == white.size
    got = np.array([[found[i, k + 1]["whitened"] for k in range(white.shape[1])] for i in ids])
    signs = np.sign((got * white).sum(0))
    assert np.abs(got - signs * white).max() < 1e-8
    assert all(found[i, k + 1]["explained"] == pytest.approx(share, rel=1e-9) for i in ids[:1] for k, share in enumerate(shares))
    assert [int(found[i, 1]["deviation"]) for i in ids] == deviation.tolist()
    assert rows[0]["n"] == len(x) and rows[0]["identity_error"] < 1e-9


def test_equals_the_covariance_way(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(400, 40)) @ rng.normal(size=(40, 40)) + 3).astype(np.float32)
    x[-2] = 0
    x[-1] = x[0]
    data = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    left_out = [(900, None, ""), (901, [None] + [1.0] * 39, ""), (902, [float("nan")] * 40, ""), (903, [float("inf")] * 40, ""), (904, [1.0], ""), (905, [], "")]
    check(vector_whitening.whiten_vectors(spark.createDataFrame(data + left_out, SCHEMA).repartition(7)).collect(), x, list(range(400)))


def test_components_without_variance_are_left_out(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.integers(-9, 9, (60, 3)), np.ones((60, 2))], 1)
    found = vector_whitening.whiten_vectors(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)).collect()
    assert {r["component"] for r in found} == {1, 2, 3} and found[0]["identity_error"] < 1e-9


def test_one_vector_and_none(spark):
    assert vector_whitening.whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], "")], SCHEMA)).count() == 0
    assert vector_whitening.whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("kind", ["plain", "falling", "equal", "few", "repeated columns"])
def test_singular_values_and_vectors(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 24))
    if kind == "falling":
        x *= np.logspace(0, -6, 24)
    elif kind == "equal":
        x = np.linalg.qr(x)[0] @ np.diag(np.repeat([3.0, 2.0, 1.0], 8)) @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    elif kind == "few":
        x = x[:, :4] @ rng.normal(size=(4, 24))
    elif kind == "repeated columns":
        x[:, 12:] = x[:, :12]
    values, vectors, total = vector_whitening.right_vectors(np.linalg.qr(x, "r"), 24)
    want = np.linalg.svd(x, compute_uv=False) ** 2
    assert len(values) == {"few": 4, "repeated columns": 12}.get(kind, 24)
    assert np.allclose(values, want[:len(values)], rtol=1e-10, atol=0) and total == pytest.approx(want.sum())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
    assert np.abs(x.T @ (x @ vectors) - vectors * values).max() < 1e-10 * want[0]


def test_embeddings_of_a_folder(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    check(vector_whitening.whitened_embeddings(spark, small).collect(), np.array([r["embedding"] for r in rows], np.float32), [r["vec_id"] for r in rows])
