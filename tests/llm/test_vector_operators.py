"""Vector operators against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rowsmith.llm import vector_copies, vector_search


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 8))
    near = base[:60] + rng.normal(size=(60, 8)) * 0.06
    found = [(i, int(i % 3), v.tolist()) for i, v in enumerate(np.concatenate([base, near, near[:20]]))]
    return found + [(900, 1, None), (901, 1, [0.0] * 8), (902, 1, [float("nan")] + [1.0] * 7), (903, None, found[0][2]), (904, 1, [None] * 8), (905, 1, [1.0])]


def usable(rows):
    return [r for r in rows if r[0] < 900 or r[0] == 903]


def test_nearest_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = vector_search.nearest_vectors(table.where("vec_id % 10 = 0"), table, k=5, recall=1.0, per_leaf=40, block=64).collect()
    data = usable(rows)
    ids, x = np.array([r[0] for r in data]), np.array([r[2] for r in data])
    hits = 0
    for q in (r for r in data if r[0] % 10 == 0):
        far = np.sqrt(((x - np.array(q[2])) ** 2).sum(1))
        want = [int(ids[i]) for i in np.lexsort((ids, far)) if ids[i] != q[0]][:5]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q[0]), key=lambda r: r["rank"])]
        assert len(got) == 5
        hits += len(set(got) & set(want))
    assert hits >= 0.95 * 5 * sum(r[0] % 10 == 0 for r in data)


def test_classes_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_copies.vector_classes(table, per_cell=50, block=16).collect()}
    data = [r for r in usable(rows) if r[1] is not None]
    x = np.array([r[2] for r in data])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (np.array([r[1] for r in data])[:, None] == np.array([r[1] for r in data]))
    reach = np.array([r[0] for r in data])
    for _ in range(len(data)):
        reach = np.where(linked, reach, 10 ** 6).min(1)
    assert len(found) == len(rows)
    for k, row in enumerate(data):
        assert found[row[0]]["n_links"] == linked[k].sum() - 1
        assert found[row[0]]["component_id"] == reach[k]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))


def test_a_hub_holds_its_class_together(spark):
    """The hub has the largest id, and its neighbours aren't linked with each other; its cell has more left blocks than right ones."""
    axes = np.concatenate([np.eye(16)[1:], -np.eye(16)[1:]])
    hub = np.eye(16)[:1]
    x = np.concatenate([0.75 * hub + (1 - 0.75 ** 2) ** 0.5 * axes, -0.6 * hub + 0.8 * axes, hub])
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_copies.vector_classes(table, least=0.7, per_cell=30, block=35).collect()}
    assert [found[i]["component_id"] for i in range(61)] == [0] * 30 + list(range(30, 60)) + [0]
    assert [i for i in range(61) if found[i]["kept"]] == [0, *range(30, 60)]
    assert found[60]["n_links"] == 30


def test_nearest_among_many_equal_vectors(spark):
    x = np.random.default_rng(5).normal(size=(1500, 4))
    x[::3] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table.where("vec_id in (0, 300, 301)"), table, k=5, recall=1.0, per_leaf=20, block=64).collect()
    got = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 300, 301)}
    assert got[0] == [3, 6, 9, 12, 15] and got[300] == [0, 3, 6, 9, 12] and len(got[301]) == 5


def test_a_small_group_finds_neighbours_beyond_it(spark):
    x = np.random.default_rng(6).normal(size=(600, 4))
    x[:3] += 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table.where("vec_id < 3"), table, k=10, recall=0.1, per_leaf=20).collect()
    assert [sum(r["query_id"] == q for r in found) for q in range(3)] == [10] * 3


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert vector_search.nearest_vectors(table, table).count() == 0
    assert vector_copies.vector_classes(table).count() == 0


def test_copied_queries_are_not_sent_to_all_tasks(spark):
    rows = [(i, [float(i % 7), float(i % 11), 1.0]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = vector_search.nearest_vectors(vectors.where("vec_id < 9"), vectors, k=3)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and all("rightHint=(strategy=broadcast)" in line for line in joins)
