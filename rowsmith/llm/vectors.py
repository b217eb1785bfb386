"""Shared steps of vector operators: valid rows, cells, and meeting the rows of a cell in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def valid_vectors(vectors: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """Rows with an id and a usable ``embedding`` (as doubles), and the dimension.

    Null and zero vectors and those with null, infinite or undefined components are left out, and so
    are vectors of another length than most have.
    """
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *columns, v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0))
    most = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims = most["size"] if most else 1
    return rows.where(F.size("embedding") == dims), dims


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def meet(left: DataFrame, right: DataFrame, cell: list[str], block: int, few: bool = False) -> DataFrame:
    """Rows of both sides with ``side`` (0: left) and ``part``, so that each left and right row of one cell share one part.

    The sides of a cell are split into blocks of about ``block`` rows and every left block meets every right
    one, so no cell is too large for a task.  Both sides have the same columns, with vec_id among them.  The
    result is dealt out and sorted by part.

    With ``few`` cells, their sizes are sent to all tasks.  Else Spark chooses, and it takes rows that were copied to
    many cells for as small as they were before, so it may try to send those.
    """
    sizes = left.select(*cell, F.lit(1).alias("l"), F.lit(0).alias("r")).union(right.select(*cell, F.lit(0), F.lit(1))).groupBy(*cell).agg(
        F.ceil(F.sum("l") / block).alias("lefts"), F.ceil(F.sum("r") / block).alias("rights")).where("lefts > 0 and rights > 0")
    sizes = F.broadcast(sizes) if few else sizes

    def dealt(rows: DataFrame, own: Column, others: str, key, side: int) -> DataFrame:
        placed = rows.join(sizes, cell).withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
        return placed.select(*rows.columns, F.lit(side).alias("side"), F.xxhash64(*cell, *key).alias("part"))

    number = F.xxhash64("vec_id")
    both = dealt(left, F.pmod(number, "lefts"), "rights", ("own", "met"), 0).union(dealt(right, F.pmod(number, "rights"), "lefts", ("met", "own"), 1))
    return both.repartition("part").sortWithinPartitions("part", "side")


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one part at a time, from rows sorted by part."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and held[0].column("part")[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def kmeans(x: np.ndarray, k: int, spherical: bool, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centres of at most ``k`` clusters of the rows of ``x``; of length 1 if ``spherical``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = np.argmax(x @ centres.T - (0 if spherical else 0.5 * (centres ** 2).sum(1)), 1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, x[:, d], len(centres)) for d in range(x.shape[1])], 1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        if spherical:
            centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def sample(rows: DataFrame, most: int, dims: int) -> np.ndarray:
    """At most ``most`` vectors, chosen by a hash of their id."""
    found = rows.select("embedding", F.xxhash64("vec_id").alias("draw"), "vec_id").orderBy("draw", "vec_id").limit(most).select("embedding").toArrow()
    return matrix(found["embedding"], dims)
