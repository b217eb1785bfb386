"""Learn what good documents look like from labelled ones, and score all documents.

Words get vectors by random indexing: each has a fixed random index vector, and its word vector adds up
the index vectors of the words around it.  A document is the mean and the spread of its words' vectors; a
small two-layer network turns that into a probability, which a temperature fitted on unseen rows calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowsmith.llm.words import U64, WordHasher, slices, words_and_signs
from rowsmith.sources.tables import read_table

SLOTS, DIMS, AROUND = 1 << 15, 32, 2


def index_vectors() -> np.ndarray:
    """A random vector of -1, 0 and 1 for every word slot; the same in every process."""
    draws = np.random.default_rng(11).integers(0, 8, (SLOTS, DIMS))
    return (draws == 0).astype(np.float32) - (draws == 1)


def word_slots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of all words and signs, in runs of texts, and the number of each text's first one."""
    hasher = WordHasher(words_and_signs(), lower=False)
    for _, _, data, at in slices(column, 1 << 18):  # each word takes a few vectors
        words, first = hasher.hash(data, at)
        yield (words % U64(SLOTS)).astype(np.int64), first


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: the slots of this task's words, and for each the sum of the index vectors around its words."""
    index, total = index_vectors(), np.zeros((DIMS, SLOTS))
    for batch in batches:
        for slots, first in word_slots(batch.column("text")):
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            near = np.zeros((len(slots), DIMS), np.float32)
            for step in range(1, AROUND + 1):
                same = (text[step:] == text[:-step])[:, None]
                near[step:] += index[slots[:-step]] * same
                near[:-step] += index[slots[step:]] * same
            for d in range(DIMS):
                total[d] += np.bincount(slots, near[:, d], SLOTS)
    yield sums_row(total.T)


def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of ``context_sums``."""
    total = np.zeros((SLOTS, DIMS))
    for batch in batches:
        for slots, sums in zip(*batch.columns, strict=True):
            total[np.frombuffer(slots.as_buffer(), np.int32)] += np.frombuffer(sums.as_buffer()).reshape(-1, DIMS)
    yield sums_row(total)


def sums_row(total: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(total.any(1)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array([some.tobytes()]), pa.array([total[some].tobytes()])], names=["slots", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every word slot, from the words around its words in all texts.

    The sums are whole numbers, so they are the same however rows are dealt.
    """
    kinds = "slots binary, sums binary"
    sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(context_sums, kinds)
    sums = sums.repartition(32, F.monotonically_increasing_id()).mapInArrow(add_sums, kinds).repartition(1).mapInArrow(add_sums, kinds).toArrow()  # one row
    total = np.zeros((SLOTS, DIMS))
    total[np.frombuffer(sums["slots"][0].as_buffer(), np.int32)] = np.frombuffer(sums["sums"][0].as_buffer()).reshape(-1, DIMS)
    vectors = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6) + 0.5 * index_vectors()
    return vectors.astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean and the standard deviation of its word vectors, and how often a word repeats the last one."""
    rows = []
    for slots, first in word_slots(column):
        count = np.diff(first)
        out = np.zeros((len(count), 2 * DIMS + 1), np.float32)
        some = np.flatnonzero(count)
        if len(some):
            own, starts, n = vectors[slots], first[:-1][some], count[some][:, None]
            out[some, :DIMS] = mean = np.add.reduceat(own, starts) / n
            out[some, DIMS:-1] = np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / n - mean * mean, 0))
            again = np.zeros(len(slots), np.float32)
            again[1:] = slots[1:] == slots[:-1]
            out[some, -1] = np.add.reduceat(again, starts) / n[:, 0]
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, 2 * DIMS + 1), np.float32)


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 128) -> dict:
    """Weights of a two-layer network for P(y = 1), by Adam; a fifth of the rows fits the temperature."""
    rng = np.random.default_rng(5)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    order = rng.permutation(len(x))
    held, own = order[:len(x) // 5], order[len(x) // 5:]
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(own)
        for k in range(0, len(own), batch):
            a, t = x[own[k:k + batch]], y[own[k:k + batch]]
            inner = np.maximum(a @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - t) / len(t)
            back = np.outer(error, weights[2]) * (inner > 0)
            step += 1
            for i, slope in enumerate((a.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error, error.sum(keepdims=True))):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope * slope
                weights[i] = weights[i] - 0.003 * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    model = {"centre": centre, "scale": scale, "weights": weights, "temperature": 1.0}
    if len(held):
        logit, t = logits(x[held] * scale + centre, model), y[held]
        loss = lambda c: np.mean(np.logaddexp(0, np.where(t == 1, -logit, logit) / c))
        model["temperature"] = float(min(np.geomspace(1, 16, 33), key=loss))
    return model


def logits(x: np.ndarray, model: dict) -> np.ndarray:
    first, bias, second, last = model["weights"]
    return (np.maximum((x - model["centre"]) / model["scale"] @ first + bias, 0) @ second + last) / model["temperature"]


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> dict | None:
    """A model of ``labels`` (doc_id, and quality of 0 or 1) over the texts of ``docs``.

    Word vectors come from all of ``docs``.  The network learns from at most ``most`` labelled documents, chosen by a
    hash of their id, whatever the size of the tables.  Null labels and ids don't count; of several labels for one id
    the largest holds.  Texts are read whole, however long.  Returns None if there is nothing to learn from.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", "text").repartition(8, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    vectors = word_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([x.tobytes() for x in pooled(batch.column("text"), vectors)], pa.binary())],
                                             names=["quality", "x"])

    rows = sample.select(F.col("quality").cast("double").alias("quality"), "text").mapInArrow(features, "quality double, x binary").toArrow()
    if not rows.num_rows:
        return None
    x = np.stack([np.frombuffer(v.as_buffer(), np.float32) for v in rows["x"]])
    return train(x.astype(np.float64), rows["quality"].to_numpy()) | {"vectors": vectors}


def score_quality(docs: DataFrame, model: dict | None, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the probability that a text is good (0.5 without a model).

    Scores depend on the text alone; a null text counts as empty.  An input column of that name is replaced.
    """
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            x = pooled(batch.column("text"), own["vectors"])
            score = 1 / (1 + np.exp(-np.clip(logits(x, own), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score.astype(np.float64))], names=[*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(column, DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches ``threshold``, with the columns they had."""
    score = "score"
    while score in docs.columns:
        score += "_"
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model, score).where(F.col(score) >= threshold).drop(score)


def document_quality(spark, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, learnt from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= threshold).cast("int").alias("predicted"))
