"""Run order and report changes, against plain versions of their rules."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from rowsmith.operators.run_order import run_order
from rowsmith.plans.job_changes import plan_job_runs, trace_report_changes


def plain_order(jobs: set[str], edges: set[tuple[str, str]]) -> set[tuple]:
    """Groups and waves by walking the graph from every job."""
    following = defaultdict(set)
    for a, b in edges:
        following[a].add(b)
    fed: dict[str, set[str]] = {}
    for job in jobs:
        seen, waiting = set(), [job]
        while waiting:
            for node in following[waiting.pop()] - seen:
                seen.add(node)
                waiting.append(node)
        fed[job] = seen & jobs - {job}
    group = {a: min([a, *(b for b in fed[a] if a in fed[b])]) for a in jobs}
    feeders = defaultdict(set)
    for a in jobs:
        for b in fed[a]:
            if group[a] != group[b]:
                feeders[group[b]].add(group[a])
    waves: dict[str, int] = {}

    def wave(g: str) -> int:
        if g not in waves:
            waves[g] = 1 + max((wave(f) for f in feeders[g]), default=0)
        return waves[g]

    sizes = defaultdict(int)
    for a in jobs:
        sizes[group[a]] += 1
    return {(a, group[a], sizes[group[a]], wave(group[a])) for a in jobs}


def test_order_of_random_graphs(spark):
    rng = random.Random(12)
    names = [f"n{i:02}" for i in range(60)]
    edges = {(names[min(a, b)], names[max(a, b)]) for a, b in (rng.sample(range(60), 2) for _ in range(70))}
    edges |= {(names[40], names[10]), (names[30], names[25]), (names[5], names[5]), (names[50], "unlisted"), ("unlisted", names[55])}
    jobs = set(names[::2]) | {"alone"}
    assets = spark.createDataFrame([(n, "airflow" if n in jobs else "warehouse") for n in [*names, "alone"]], "asset_id string, connection_type string")
    frame = spark.createDataFrame([*edges, *list(edges)[:9]], "src_asset_id string, dst_asset_id string")
    found = run_order(assets, frame)
    assert {tuple(r) for r in found.collect()} == plain_order(jobs, edges) and found.count() == len(jobs)


def test_order_without_edges(spark):
    assets = spark.createDataFrame([("b", "airflow"), ("a", "airflow")], "asset_id string, connection_type string")
    assert sorted(map(tuple, run_order(assets, spark.createDataFrame([], "src_asset_id string, dst_asset_id string")).collect())) == [("a", "a", 1, 1), ("b", "b", 1, 1)]


def test_order_of_all_jobs(spark, small):
    assets, edges = (spark.read.parquet(f"{small}/lineage_{name}.parquet") for name in ("assets", "edges"))
    jobs = {r["asset_id"] for r in assets.collect() if r["connection_type"] == "airflow"}
    want = plain_order(jobs, {(r["src_asset_id"], r["dst_asset_id"]) for r in edges.collect()})
    assert {tuple(r) for r in plan_job_runs(spark, small).collect()} == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pushes_behind_reports(spark, folder, request):
    folder = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    before, assets = defaultdict(set), read("lineage_assets")
    for r in read("lineage_edges"):
        before[r["dst_asset_id"]].add(r["src_asset_id"])
    names = {r["asset_id"]: r["name"] for r in assets if r["connection_type"] == "airflow"}
    pushed, times = defaultdict(set), {}
    for r in read("push_events"):
        listed = (r["changed_list"] or "").strip()
        lists = [listed.split(",")] if listed else [c[k] or [] for c in r["commits"] or [] for k in ("added", "modified", "removed")]
        paths = [p.strip() if listed else p for part in lists for p in part if p]
        pushed[r["push_id"]] |= {os.path.splitext(p.rsplit("/", 1)[-1])[0] for p in paths if p.endswith(".py")}
        times[r["push_id"]] = r["pushed_at"]
    want = set()
    for report in {r["asset_id"] for r in assets if r["asset_group"] == "report"}:
        depth, level = {report: 0}, {report}
        for hop in (1, 2, 3):
            level = {s for node in level for s in before[node]} - depth.keys()
            depth |= dict.fromkeys(level, hop)
        upstream = {names[a]: 0 for a in depth if a in names and a != report}
        for push, stems in pushed.items():
            if not upstream.keys().isdisjoint(stems):
                hit = [d for a, d in depth.items() if a in names and a != report and names[a] in stems]
                want.add((report, push, times[push], len(hit), min(hit)))
    rows = trace_report_changes(spark, folder).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
