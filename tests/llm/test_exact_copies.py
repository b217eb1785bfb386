"""The digest table against a plain grouping of texts."""

from __future__ import annotations

import hashlib
import uuid

import pytest

from rowsmith.llm import exact_copies
from rowsmith.session import run_folder

SCHEMA = "doc_id long, text string, keep_id string"  # keep_id clashes with a result column


def sha(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture
def index(spark) -> dict:
    return {"index": f"digests_{uuid.uuid4().hex}", "path": f"{run_folder(spark, 'digests')}/index", "buckets": 4}


def test_batches_equal_a_plain_grouping(spark, index):
    long = "word " * 200_000
    first = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "ä"), (7, "a "), (8, long), (9, long), (None, "a"), (None, "b")]
    found = exact_copies.add_texts(spark.createDataFrame([(*r, "x") for r in first], SCHEMA), **index).collect()
    last = {}
    for number, text in first:
        last.setdefault(text or "", []).append(number)
    want = [(n, max((x for x in last[t or ""] if x), default=None), len(last[t or ""]), sha(t)) for n, t in first]
    key = lambda r: (r[3], r[0] or 0)
    assert sorted([(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found], key=key) == sorted(want, key=key)
    assert sorted(r["doc_id"] or 0 for r in found if r["kept"]) == [0, 2, 3, 5, 6, 7, 9]

    second = exact_copies.add_texts(spark.createDataFrame([(20, "a", ""), (21, "new", ""), (22, "new", ""), (0, "b", "")], SCHEMA), **index).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in second} == {
        20: (2, 1, False), 21: (22, 2, False), 22: (22, 2, True), 0: (None, 1, False)}
    assert spark.table(index["index"]).count() == 8


def test_one_of_wholly_repeated_rows_stays(spark, index):
    found = exact_copies.add_texts(spark.createDataFrame([(1, "a", "")] * 5 + [(0, "a", "")], SCHEMA), **index).collect()
    assert [r["doc_id"] for r in found if r["kept"]] == [1] and {r["group_size"] for r in found} == {6}


def test_a_text_with_many_copies_is_split(spark, index):
    many = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', string(id)) as text")
    found = exact_copies.add_texts(many, **index)
    assert found.where("kept").count() == 20_001
    assert found.where("group_size = 10000 and keep_id = 29997").count() == 10_000


def test_no_documents(spark, index):
    assert exact_copies.add_texts(spark.createDataFrame([], SCHEMA), **index).count() == 0
    assert exact_copies.add_texts(spark.createDataFrame([(1, "a", "")], SCHEMA), **index).first()["kept"]


def test_documents_of_a_folder(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    want = sorted((i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_copies.document_copies(spark, small).collect())) == want
