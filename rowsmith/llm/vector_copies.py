"""Find nearly equal vectors of the same label, and group them.

Spherical k-means deals the vectors into cells, and blocks of a cell are compared by matrix products.  A vector
close to the border of its cell also visits the cells beyond, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rowsmith.llm.graph import components
from rowsmith.llm.vectors import kmeans, matrix, meet, parts, sample, valid_vectors
from rowsmith.session import work_root
from rowsmith.sources.tables import read_table

LEAST = 0.98


def in_cells(batches: Iterator[pa.RecordBatch], centres: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """Each vector in its own cell (home) and in those where a vector with a cosine of at least ``least`` may live.

    Such a vector lies beyond the plane halfway between two centres, so the angle to that plane must be small enough.
    """
    reach = np.sqrt(1 - least * least) + 1e-9
    between = np.maximum(np.linalg.norm(centres[:, None] - centres[None], axis=2), 1e-12)
    for batch in batches:
        x = matrix(batch.column("embedding"), centres.shape[1])
        near = x / np.linalg.norm(x, axis=1, keepdims=True) @ centres.T
        home = np.argmax(near, 1)
        rows, cells = np.nonzero((near[np.arange(len(x)), home][:, None] - near) / between[home] <= reach)
        found = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(cells.astype(np.int32)), pa.array(cells == home[rows])], names=[*found.schema.names, "cell", "home"])


def links_in_parts(batches: Iterator[pa.RecordBatch], dims: int, least: float) -> Iterator[pa.RecordBatch]:
    """Per part and vector with links: how many it has as a left one, and the smallest id that links reach within the part.

    Right vectors are given too, with no links counted: they hold together what they link in different parts.
    """
    for part in parts(batches):
        side, ids, copies = (part.column(name).to_numpy() for name in ("side", "vec_id", "copies"))
        x = matrix(part.column("embedding"), dims)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        linked = x[left] @ x[right].T >= least
        n = linked @ copies[right]
        some = np.flatnonzero(n)
        if not len(some):
            continue
        linked, reach, last = linked[some], ids[left[some]], None
        while last is None or (reach != last).any():
            last = reach
            far = np.where(linked, reach[:, None], np.iinfo(np.int64).max).min(0)
            far = np.minimum(far, ids[right])
            reach = np.minimum(reach, np.where(linked, far, np.iinfo(np.int64).max).min(1))
        met = np.flatnonzero(linked.any(0) & (far < ids[right]))
        columns = np.append(ids[left[some]], ids[right[met]]), np.append(n[some], np.zeros(len(met))).astype(np.int64), np.append(reach, far[met])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["vec_id", "n", "reach"])


def vector_classes(vectors: DataFrame, least: float = LEAST, most: int = 20_000, per_cell: int = 4096, block: int = 1024) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least``, for every row of ``vectors``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that links reach, its
    own included) and kept (whether it is that one: the representative of its group).  A null label, and vectors that
    are null, zero, of unusual length or hold null or non-finite components, link with nothing.  Equal vectors of a
    label are compared once.  Repeated ids count as vectors of their own in n_links and share their class.

    Cells are fitted on at most ``most`` vectors; each has about ``per_cell`` rows, however many there are.
    """
    work_root(vectors.sparkSession)  # sets the shared checkpoint folder
    rows, dims = valid_vectors(vectors.where("label is not null"), "label")
    spread = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    fitted = sample(spread, most, dims)
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    if not len(fitted):
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    cells = max(1, min(len(fitted) // 20, spread.count() // per_cell))
    centres = kmeans(fitted / np.linalg.norm(fitted, axis=1, keepdims=True), cells, spherical=True)
    kinds = "label int, embedding array<double>, vec_id long, copies long, cell int, home boolean"
    placed = spread.withColumn("label", F.col("label").cast("int")).mapInArrow(lambda batches: in_cells(batches, centres, least), kinds)
    both = meet(placed.drop("home"), placed.where("home").drop("home"), ["label", "cell"], block)
    found = both.mapInArrow(lambda batches: links_in_parts(batches, dims, least), "vec_id long, n long, reach long").checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = components(found.select("vec_id", "reach"))
    own = rows.select("vec_id", "label", "embedding").join(
        spread.select("label", "embedding", F.col("vec_id").alias("first_id")), ["label", "embedding"]).select("vec_id", "first_id").distinct()
    own = own.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id").join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
    own = own.groupBy("vec_id").agg(F.max("n").alias("n"), F.min(F.coalesce("root", "first_id")).alias("root"))
    return every.select("vec_id").join(own, "vec_id", "left").select(
        "vec_id", F.greatest(F.coalesce("n", F.lit(1)) - 1, F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))


def embedding_classes(spark, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return vector_classes(read_table(spark, folder, "embeddings"))
