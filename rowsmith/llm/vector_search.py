"""Nearest neighbours by a tree of k-means cells, searched best bin first.

The tree is fitted on a bounded sample; every vector is stored in its leaf.  A query walks the tree with a
priority queue, always opening the nearest node next.  How many leaves it visits is calibrated: visits widen
until enough true neighbours of sample queries are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.llm.vectors import kmeans, matrix, meet, parts, sample, valid_vectors
from rowsmith.sources.tables import read_table


def build_tree(x: np.ndarray, leaves: int, branches: int = 8) -> dict:
    """Centres of a node's children, and the children: further nodes or leaf numbers."""
    count = 0

    def node(rows: np.ndarray, wanted: int) -> dict | int:
        nonlocal count
        if wanted <= 1 or len(rows) < 2 * branches:
            count += 1
            return count - 1
        centres = kmeans(rows, min(branches, wanted), spherical=False)
        near = nearest(rows, centres)
        if (near == near[0]).all():  # equal vectors can't be divided
            count += 1
            return count - 1
        return {"centres": centres, "children": [node(rows[near == k], round(wanted * np.mean(near == k))) for k in range(len(centres))]}

    root = node(x, leaves)
    return {"root": root, "leaves": count}


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - 0.5 * (centres ** 2).sum(1), 1)


def leaf_of(x: np.ndarray, tree: dict) -> np.ndarray:
    found = np.zeros(len(x), np.int32)
    waiting = [(tree["root"], np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, int):
            found[rows] = node
        elif len(rows):
            near = nearest(x[rows], node["centres"])
            waiting += [(child, rows[near == k]) for k, child in enumerate(node["children"])]
    return found


def best_leaves(query: np.ndarray, tree: dict, visits: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
    """The first ``visits`` leaves that a best-bin-first walk reaches, and more until they hold ``least`` vectors by ``sizes``."""
    queue, found, turn, held = [(0.0, 0, tree["root"])], [], 0, 0
    while queue and (len(found) < visits or held < least):
        _, _, node = heapq.heappop(queue)
        if isinstance(node, int):
            found.append(node)
            held += 0 if sizes is None else int(sizes[node])
            continue
        for far, child in zip(((node["centres"] - query) ** 2).sum(1).tolist(), node["children"], strict=True):
            turn += 1
            heapq.heappush(queue, (far, turn, child))
    return found


def calibrate(x: np.ndarray, tree: dict, k: int, recall: float, queries: int = 200) -> int:
    """The fewest leaf visits that find the share ``recall`` of the ``k`` nearest neighbours within the sample."""
    leaf, needed = leaf_of(x, tree), []
    for q in range(min(queries, len(x))):
        far = ((x - x[q]) ** 2).sum(1)
        far[q] = np.inf
        order = {number: place for place, number in enumerate(best_leaves(x[q], tree, tree["leaves"]))}
        needed += [order[int(leaf[i])] + 1 for i in np.argsort(far)[:min(k, len(x) - 1)]]
    return int(np.quantile(needed, recall, method="higher")) if needed else tree["leaves"]


def nearest_in_parts(batches: Iterator[pa.RecordBatch], dims: int, k: int) -> Iterator[pa.RecordBatch]:
    """Per part each query's ``k`` nearest vectors, by distances in double precision."""
    for part in parts(batches):
        side, ids = part.column("side").to_numpy(), part.column("vec_id").to_numpy()
        x = matrix(part.column("embedding"), dims)
        data, names = x[side == 1], ids[side == 1]
        norms, rows = (data ** 2).sum(1), []
        for query, name in zip(x[side == 0], ids[side == 0].tolist(), strict=True):
            far = norms - 2 * (data @ query)
            far[names == name] = np.inf
            if len(far) > k:  # a margin for rounding, then exact distances
                near = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1] + 1e-9 * (1 + norms.max() + query @ query))
            else:
                near = np.arange(len(far))
            near = near[names[near] != name]
            exact = np.sqrt(((data[near] - query) ** 2).sum(1))
            chosen = np.lexsort((names[near], exact))[:k]
            rows += [(name, int(names[near[i]]), float(exact[i])) for i in chosen]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                         names=["query_id", "vec_id", "score"])


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.97, most: int = 20_000, per_leaf: int = 512,
                    block: int = 2048) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance: query_id, rank (from 1), vec_id and score, the distance.

    Both tables have vec_id and embedding.  A vector is no neighbour of a query with its own id; ties go to the
    smaller id.  Null ids, null and zero vectors and those with null or non-finite components or of unusual length
    take no part.  The tree and the number of visits are fitted on at most ``most`` vectors; the calibrated
    ``recall`` is the share of true neighbours found.  Every vector is searched, in blocks of ``block`` rows.
    """
    data, dims = valid_vectors(vectors)
    asked = valid_vectors(queries)[0].where(F.size("embedding") == dims).dropDuplicates(["vec_id"])
    fitted = sample(data, most, dims)
    tree = build_tree(fitted, max(1, min(len(fitted) // 32, data.count() // per_leaf)))
    visits = calibrate(fitted, tree, k, recall)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf_of(matrix(batch.column("embedding"), dims), tree))], names=["vec_id", "embedding", "leaf"])

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 16) for whole in batches for k in range(0, whole.num_rows, 16)):  # a query is copied to hundreds of leaves
            leaves = [best_leaves(q, tree, visits, sizes, k + 1) for q in matrix(batch.column("embedding"), dims)]
            rows = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array([y for x in leaves for y in x], pa.int32())], names=["vec_id", "embedding", "leaf"])

    kinds = "vec_id long, embedding array<double>, leaf int"
    placed = data.mapInArrow(stored, kinds)
    counts = placed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).toPandas()  # one row per leaf
    sizes = np.zeros(tree["leaves"], np.int64)
    sizes[counts["leaf"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    both = meet(asked.mapInArrow(visited, kinds), placed, ["leaf"], block, few=True)
    found = both.mapInArrow(lambda batches: nearest_in_parts(batches, dims, k), "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_vectors(rows.where("vec_id % 100 = 0"), rows)
