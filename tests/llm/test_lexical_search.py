"""Ranked search against scoring every text for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rowsmith.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(queries, docs, k: int = 10) -> list[tuple]:
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    texts, total = len(held), sum(sum(c.values()) for _, c in held)
    holding, found = Counter(w for _, c in held for w in c), []
    for item in sorted({i for i, _ in queries}):
        asked, scores = {w for i, t in queries if i == item for w in words(t)}, []
        for number, counts in held:
            length = 10 + 90 * sum(counts.values()) * texts // total
            scores.append((-sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[w] + 1)))
                                * (10 ** 9 * counts[w] // (1000 * counts[w] + 8 * length)) for w in asked if w in counts), number))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] and x[1] is not None)[:k], 1)]
    return found


@pytest.mark.parametrize("width,block", [(1 << 18, 2000), (16, 3)])
def test_equals_scoring_every_text(spark, width, block):
    rng = random.Random(4)
    some = [f"{a}{b}" for a in "abcdefgh" for b in ("o", "É", "9", "日", "um")]
    docs = [(i, " ".join(rng.choices(some, range(1, 41), k=rng.randint(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "AO, ao;ao" * 30_000), (None, "ao bo")]
    queries = [(i, " ".join(rng.choices(some, k=8))) for i in range(9)] + [(20, None), (21, "?"), (22, "unheard"), (23, "ao"), (23, "bo BO")]
    found = lexical_search.search_texts(spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "1 as rank"),
                                        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score").repartition(5), width=width, block=block)
    assert sorted(map(tuple, found.collect())) == every_score(queries, docs)


def test_nothing_to_search(spark):
    queries, docs = (spark.createDataFrame([], f"{name} long, text string") for name in ("item_id", "doc_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_texts(queries, some.withColumnRenamed("item_id", "doc_id")).count() == 0
    assert lexical_search.search_texts(some, docs).count() == 0


def test_documents_of_a_folder(spark, small):
    queries, docs = ([tuple(r) for r in spark.read.parquet(f"{small}/{name}.parquet").select(key, "text").collect()]
                     for name, key in (("benchmark", "item_id"), ("documents", "doc_id")))
    assert sorted(map(tuple, lexical_search.documents_by_benchmark_item(spark, small).collect())) == every_score(queries, docs)
