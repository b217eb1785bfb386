"""Reachability, change impact lists, job pages and catalog links on small made-up graphs."""

import re

import pytest
from rowsmith.functions.text import path_stem, split_path_list
from rowsmith.functions.urls import asset_url

ASSET_SCHEMA = ("asset_id string, name string, connection_id string, connection_type string, asset_name string, "
                "asset_group string, is_transform boolean, redirect_id string")


def assets_frame(spark, rows):
    full = [(a, n, c, t, an, g, tr, r) for a, n, c, t, an, g, tr, r in rows]
    return spark.createDataFrame(full, ASSET_SCHEMA)


def edges_frame(spark, pairs):
    import datetime as dt
    return spark.createDataFrame([(s, d, dt.datetime(2025, 1, 1)) for s, d in pairs],
                                 "src_asset_id string, dst_asset_id string, observed_at timestamp_ntz")


@pytest.fixture()
def graph(spark):
    # j1 -> a -> b -> c -> d (d is 4 hops away), a cycle back to j1, a diamond a->x->c, and 'ghost' not an asset.
    assets = assets_frame(spark, [
        ("j1", "job_one", "c1", "airflow", "job_one", "pipeline", False, "r1"),
        ("a", "A", "c1", "snowflake", "DB.A", "data", None, "ra"),
        ("b", "B", "c1", "snowflake", "DB.B", "data", None, "rb"),
        ("c", "C", "c1", "snowflake", "DB.C", "data", None, "rc"),
        ("d", "D", "c1", "snowflake", "DB.D", "data", None, "rd"),
        ("x", "X", "c1", "snowflake", "DB.X", "data", None, "rx"),
        ("j2", "job_two", "c2", "Airflow", "job_two", "pipeline", True, None),
    ])
    edges = edges_frame(spark, [("j1", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("b", "j1"), ("a", "x"),
                                ("x", "c"), ("a", "b"), ("j1", "ghost"), ("ghost", "d")])
    return assets, edges


def test_path_helpers(spark):
    df = spark.createDataFrame([(" a/b.py,\t,,c.d.py , .py,x/y",)], "s string")
    paths = df.select(split_path_list("s").alias("p")).first()["p"]
    assert paths == ["a/b.py", "c.d.py", ".py", "x/y"]
    stems = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string").select(path_stem("p")).collect()]
    assert stems == ["b", "c.d", ".py", "y"]


def test_asset_urls(spark):
    df = spark.createDataFrame([("pipeline", True, "1"), ("pipeline", False, None), ("data", None, "3"),
                                ("Data", None, "4"), (None, None, "5")],
                               "g string, t boolean, r string")
    base = "https://h.example:8443/app/x?y=1#top"
    got = [r[0] for r in df.select(asset_url(__import__("pyspark.sql.functions", fromlist=["lit"]).lit(base),
                                             df.g, df.t, df.r)).collect()]
    assert got == ["https://h.example:8443/observe/pipeline/transformation/1/run?y=1#top",
                   "https://h.example:8443/observe/pipeline/task/null/run?y=1#top",
                   "https://h.example:8443/observe/data/3/measures?y=1#top", "#", "#"]
    bad = df.select(asset_url(__import__("pyspark.sql.functions", fromlist=["lit"]).lit("not a url"),
                              df.g, df.t, df.r)).collect()
    assert {r[0] for r in bad} == {"#"}


def test_hot_keys_are_split_and_join_like_others(spark):
    from rowsmith.operators.skew import hot_keys, skew_join
    right = spark.range(100).selectExpr("if(id < 70, 1, if(id < 95, 2, 3)) as k", "id")
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")], "j int, s string")
    assert hot_keys(right, "k", 10) == {8: [1], 4: [2]}
    got = sorted((r["j"], r["s"], r["id"]) for r in skew_join(left, right, "j", "k", 10).collect())
    assert got == sorted((r["j"], r["s"], r["id"]) for r in left.join(right, left["j"] == right["k"]).collect())
    assert len(got) == 2 * 70 + 25 + 5
