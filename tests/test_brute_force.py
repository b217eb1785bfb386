"""Jobs without reference SQL checked against plain-Python versions of their rules on the odd-rows tables."""

from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest
from rowsmith.plans import sales


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_latest_snapshot_matches_python(spark, odd):
    best = {}
    for r in rows(odd, "salesorders"):
        key = r["SALESORDERID"]
        rank = (r["CHANGEDAT"] is not None, r["CHANGEDAT"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    got = {r["SALESORDERID"]: r.asDict() for r in sales.latest_salesorder_snapshot(spark, odd).collect()}
    assert set(got) == set(best)
    source = {tuple(sorted(r.items())) for r in rows(odd, "salesorders")}
    for key, row in got.items():
        assert row["CHANGEDAT"] == best[key][1]["CHANGEDAT"]
        assert tuple(sorted(row.items())) in source


def python_depths(assets, edges, max_depth):
    out_edges = defaultdict(set)
    for e in edges:
        out_edges[e["src_asset_id"]].add(e["dst_asset_id"])
    present = {a["asset_id"] for a in assets}
    result = {}
    for job in (a for a in assets if a["connection_type"] == "airflow"):
        start = job["asset_id"]
        seen, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            if max_depth is not None and seen[node] >= max_depth:
                continue
            for nxt in out_edges[node]:
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for node, d in seen.items():
            if d >= 1 and node in present:
                result[(start, node)] = d
    return result


def python_impacts(assets, edges, stems):
    by_id = {a["asset_id"]: a for a in assets}
    depths = python_depths(assets, edges, 3)
    jobs = [a for a in assets if a["connection_type"] == "airflow" and a["name"] in stems]
    out = {}
    for stem in sorted({j["name"] for j in jobs}):
        direct, indirect = [], []
        for job in (j for j in jobs if j["name"] == stem):
            reach = [(d, a) for (root, a), d in depths.items() if root == job["asset_id"]]
            i_names = {by_id[a]["name"] for d, a in reach if d >= 2}
            for d, a in reach:
                entry = ((job["asset_id"], d, a), by_id[a])
                if d >= 2:
                    indirect.append(entry)
                elif by_id[a]["name"] not in i_names:
                    direct.append(entry)

        def triple(asset):
            return asset["name"], asset["connection_id"], asset["asset_name"]

        def first_per_triple(entries):
            kept = {}
            for order, asset in sorted(entries, key=lambda e: e[0]):
                kept.setdefault(triple(asset), (order, asset))
            return sorted(kept.values(), key=lambda e: e[0])

        direct = first_per_triple(direct)
        direct_triples = {triple(a) for _, a in direct}
        indirect = first_per_triple([e for e in indirect if triple(e[1]) not in direct_triples])

        def label(asset):
            return asset["name"] if asset["name"] else "Unknown"

        out[stem] = (len(direct), len(indirect), [label(a) for _, a in direct], [label(a) for _, a in indirect])
    return out
