"""Rank texts by the rare words that they share with a set of queries.

Two passes over the texts.  The first counts texts, words and, for the words of the queries only, the texts that
hold them.  The second folds each text into a sketch: its words fall into a fixed number of slots by hash, and a slot
keeps the largest impact of its words.  No word has more impact than its slot, so looking up a query's words in a
sketch bounds the text's score from above.  One matrix product bounds a block of texts for all queries at once.
Each query's texts are then scored exactly in the order of falling bounds, until the bound drops below the worst of
the best scores so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.llm.words import WordHasher, plain_words, slices
from rowsmith.sources.tables import read_table


def word_counts(column: pa.Array, hasher: WordHasher, most: int = 512) -> Iterator[tuple]:
    """Blocks of at most ``most`` texts: the first one's row, the words of each text, and the distinct words' text, hash and count.

    Distinct words are in the order of texts, then hashes.
    """
    for start, _, data, at in slices(column):
        words, first = hasher.hash(data, at)
        for a in range(0, len(first) - 1, most):
            here = first[a:a + most + 1]
            found, sizes = words[here[0]:here[-1]], np.diff(here)
            texts = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((found, texts))
            found, texts = found[order], texts[order]
            new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (texts[1:] != texts[:-1]))[:len(found)])
            yield start + a, sizes, texts[new], found[new], np.diff(np.append(new, len(found)))


def count_words(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per task: its texts with words, their words, and for each of the sorted ``terms`` the texts that hold it."""
    hasher, texts, total, holding = WordHasher(plain_words()), 0, 0, np.zeros(len(terms), np.int64)
    for batch in batches:
        for _, sizes, _, found, _ in word_counts(batch.column("text"), hasher):
            texts, total = texts + np.count_nonzero(sizes), total + int(sizes.sum())
            place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            holding += np.bincount(place[terms[place] == found], minlength=len(terms))
    yield counts_row(texts, total, holding)


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, total, holding = 0, 0, np.zeros(0, np.int64)
    for batch in batches:
        for a, b, c in zip(*(batch.column(name) for name in ("texts", "words", "holding")), strict=True):
            texts, total, one = texts + a.as_py(), total + b.as_py(), c.values.to_numpy()
            holding = holding + one if len(holding) else one
    yield counts_row(texts, total, holding)


def counts_row(texts: int, total: int, holding: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([texts], pa.int64()), pa.array([total], pa.int64()), pa.array([holding], pa.list_(pa.int64()))],
                                      names=["texts", "words", "holding"])


def impact(counts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """What ``counts`` occurrences of a word are worth in a text of relative ``length``: more for more, up to a million."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * length, 1)


def relative_length(sizes: np.ndarray, texts: int, total: int) -> np.ndarray:
    """Text lengths in words, as 10 plus 90 times their ratio to the mean."""
    return 10 + 90 * sizes * texts // max(total, 1)


def best_in_task(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], texts: int, total: int, k: int,
                 width: int) -> Iterator[pa.RecordBatch]:
    """The task's ``k`` best texts for each query, given as its words' hashes and weights."""
    hasher, mask = WordHasher(plain_words()), np.uint64(width - 1)
    asked = np.unique(np.concatenate([terms & mask for terms, _ in queries]))
    column = np.full(width, -1, np.int64)  # only slots that some query looks up are kept
    column[asked.astype(np.int64)] = np.arange(len(asked))
    weights = np.zeros((len(asked), len(queries)))
    for q, (terms, worth) in enumerate(queries):
        np.add.at(weights[:, q], column[(terms & mask).astype(np.int64)], worth)
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    least = np.ones(len(queries))  # the score that a text must reach to be among a query's best
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for start, sizes, owner, found, counts in word_counts(batch.column("text"), hasher):
            length = relative_length(sizes, texts, total)
            slots = column[(found & mask).astype(np.int64)]
            some = np.flatnonzero(slots >= 0)
            sketch = np.zeros(len(sizes) * len(asked), np.int64)
            np.maximum.at(sketch, owner[some] * len(asked) + slots[some], impact(counts[some], length[owner[some]]))
            bounds = sketch.reshape(-1, len(asked)).astype(np.float64) @ weights
            edges = np.searchsorted(owner, np.arange(len(sizes) + 1))
            for q in np.flatnonzero((bounds >= least).any(0)).tolist():
                terms, worth = queries[q]
                rows = np.flatnonzero(bounds[:, q] >= least[q])
                for row in rows[np.argsort(-bounds[rows, q], kind="stable")].tolist():
                    if bounds[row, q] < least[q]:
                        break
                    own, n = found[edges[row]:edges[row + 1]], counts[edges[row]:edges[row + 1]]
                    place = np.searchsorted(own, terms)
                    place[place == len(own)] = 0
                    held = own[place] == terms
                    entry = int((worth[held] * impact(n[place[held]], int(length[row]))).sum()), -int(ids[start + row])
                    if entry[0] and len(best[q]) < k:
                        heapq.heappush(best[q], entry)
                    elif entry[0]:
                        heapq.heappushpop(best[q], entry)
                    if len(best[q]) == k:
                        least[q] = best[q][0][0]
    rows = [(q, -name, score) for q, found in enumerate(best) for score, name in found]
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["query", "doc_id", "score"])


def search_texts(queries: DataFrame, docs: DataFrame, k: int = 10, width: int = 1 << 18, block: int = 2000) -> DataFrame:
    """The ``k`` best texts of each query: item_id, rank (from 1), doc_id and score.

    ``queries`` has item_id and text, ``docs`` doc_id and text; other columns are not read.  Words are runs of digits,
    letters and signs beyond ASCII, with A-Z lower-cased.  A word counts more the fewer texts hold it, and in a text
    more often or shorter than others; repeats within a query count once.  Only texts that share a weighted word with
    the query are ranked, equal scores by the smaller doc_id.

    Rows of ``queries`` that share an item_id form one query.  Null and empty texts hold no words: such queries get no
    rows and such texts are not counted.  Texts with a null doc_id count in the statistics but are not ranked.
    Repeated rows of ``docs`` are texts of their own.  ``block`` bounds the queries held in memory; with more of them
    the texts are read once for each block.  ``width`` (a power of two) is the number of slots of a sketch: any width gives the same result.
    """
    blocks = max(1, math.ceil(queries.count() / block))
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [search_block(queries.where(number == b), docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), k, width) for b in range(blocks)]
    result = found[0]
    for one in found[1:]:
        result = result.union(one)
    return result


def search_block(queries: DataFrame, docs: DataFrame, k: int, width: int) -> DataFrame:
    asked, terms_of = queries.select("item_id", "text").toArrow().combine_chunks(), {}
    hasher = WordHasher(plain_words())
    names = asked.column("item_id").to_pylist()
    for column in asked.column("text").chunks:
        for start, _, owner, found, _ in word_counts(column, hasher):
            for row in np.unique(owner).tolist():
                terms_of.setdefault(names[start + row], []).append(found[owner == row])
    terms_of = {name: np.unique(np.concatenate(found)) for name, found in terms_of.items()}
    kind = queries.schema["item_id"].dataType.simpleString()
    if not terms_of:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    terms = np.unique(np.concatenate(list(terms_of.values())))
    kinds = "texts long, words long, holding array<long>"
    counted = docs.select("text").mapInArrow(lambda batches: count_words(batches, terms), kinds)
    counted = counted.repartition(32, F.monotonically_increasing_id()).mapInArrow(add_counts, kinds).where("texts > 0").toArrow()
    texts, total = (sum(counted.column(name).to_pylist()) for name in ("texts", "words"))
    holding = sum((row.values.to_numpy() for row in counted.column("holding")), np.zeros(len(terms), np.int64))
    worth = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    sought = [(found, worth[np.searchsorted(terms, found)]) for found in terms_of.values()]
    best = docs.where("doc_id is not null").mapInArrow(lambda batches: best_in_task(batches, sought, texts, total, k, width), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame(list(enumerate(terms_of)), f"query int, item_id {kind}")
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def documents_by_benchmark_item(spark, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_texts(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
