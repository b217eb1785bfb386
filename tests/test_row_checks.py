"""Rows that break the sources' rules, against reference SQL and the quality scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_bag
from rowsmith.operators.row_checks import failing_rows
from rowsmith.plans.quality import quality_scores
from rowsmith.plans.row_checks import FAILED_ROWS_SQL, export_failed_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_failed_rows_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_bag(export_failed_rows(spark, folder), folder, FAILED_ROWS_SQL)


def test_rows_without_nulls_equal_the_scores(spark, odd):
    with_null = F.exists("failures", lambda x: x.endswith(":null"))
    nulls = {r["table_name"]: r["n"] for r in export_failed_rows(spark, odd).where(with_null).groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    for r in quality_scores(spark, odd).collect():
        assert r["rows"] - nulls.get(r["table_name"], 0) == r["passing"]


def test_reasons(spark):
    parents = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    rows = spark.createDataFrame([("1", "a", "AB", 5), ("2", "A", "ab", 11), ("3", None, "AB\n", 0), ("4", "", None, None), ("4", "", None, None)],
                                 "key string, ref string, `two letters` string, n int")
    found = failing_rows(rows, {"two letters": "[A-Z]{2}", "n": range(0, 10)}, {"ref": (parents, "id")})
    assert found.columns == [*rows.columns, "failures"]
    assert sorted((r["key"], r["failures"]) for r in found.collect()) == [
        ("2", ["ref:reference", "two letters:value", "n:value"]), ("3", ["ref:null", "two letters:value"]),
        ("4", ["ref:reference", "two letters:null", "n:null"]), ("4", ["ref:reference", "two letters:null", "n:null"])]
