"""Quality scores, threshold gates and the table reports."""

import pytest

from comparing import assert_same_bag, bag
from rowsmith.operators import quality as Q
from rowsmith.plans import quality
from rowsmith.sources import targets


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 0), (1, 400), (5, 5)], "passing bigint, rows bigint")
    got = [str(r[0]) if r[0] is not None else None for r in df.select(Q.percent_half_up("passing", "rows")).collect()]
    assert got == ["12.50", "66.67", None, "0.25", "100.00"]


def test_rule_conditions(spark):
    metrics = spark.createDataFrame([("a", "50.00"), ("b", None)], "asset string, score string")
    metrics = metrics.selectExpr("asset", "CAST(score AS DECIMAL(5,2)) AS score")
    rules = Q.rules_frame(spark, [(1, "a", "=", "50.00"), (2, "a", ">", "50.00"), (3, "a", "<", "50.00"),
                                  (4, "b", ">", "0"), (5, "missing", "<", "100")])
    got = {r["rule_id"]: r["condition_met"] for r in Q.evaluate_rules(rules, metrics).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}
    with pytest.raises(ValueError):
        Q.evaluate_rules(Q.rules_frame(spark, [(1, "a", ">=", "1")]), metrics)


def test_failed_gate_leaves_target_unchanged(spark, small, tmp_path):
    target = str(tmp_path / "guarded")
    rows = quality.gated_load(spark, small, rules=[(1, "customers", "<", "0")], target=target)
    assert [r["condition_met"] for r in rows.collect()] == [False]
    assert not targets.table_exists(spark, target)
    quality.gated_load(spark, small, rules=[(1, "customers", ">", "0")], target=target)
    assert targets.count_rows(spark, target) > 0


@pytest.mark.parametrize("name,sql", [
    ("quality_scores", quality.QUALITY_SCORES_SQL),
    ("gated_load", quality.GATED_LOAD_SQL),
    ("repeated_rows_report", quality.REPEATED_ROWS_REPORT_SQL),
    ("orphan_keys_report", quality.ORPHAN_KEYS_REPORT_SQL),
    ("join_key_skew", quality.JOIN_KEY_SKEW_SQL),
])
def test_reports_match_sql(spark, odd, name, sql):
    assert_same_bag(getattr(quality, name)(spark, odd), odd, sql)


def test_profile_matches_brute_force(spark, odd):
    import pyarrow.parquet as pq
    got = {(r["table_name"], r["column_name"]): r for r in quality.profile_columns(spark, odd).collect()}
    for table in ("customers", "salesorders", "lineage_edges"):
        t = pq.read_table(f"{odd}/{table}.parquet")
        for pos, name in enumerate(t.column_names, 1):
            row = got[(table, name)]
            assert row["position"] == pos and row["rows"] == t.num_rows
            assert row["non_null"] == t.num_rows - t.column(name).null_count
    assert got[("customers", "JoinDate")]["data_type"] == "date"
    assert got[("retail_stage", "staged_at")]["data_type"] == "timestamp_ntz"


def test_approx_distinct_within_bound(spark, odd):
    import pyarrow.parquet as pq
    for r in quality.profile_columns_approx(spark, odd).collect():
        col = pq.read_table(f"{odd}/{r['table_name']}.parquet", columns=[r["column_name"]]).column(0)
        exact = len(set(v for v in col.to_pylist() if v is not None))
        bound = 2 if exact < 40 else 0.05 * exact
        assert abs(r["approx_distinct"] - exact) <= bound, (r, exact)


def test_quantiles_within_rank_error(spark, odd):
    import pyarrow.parquet as pq
    for r in quality.amount_quantiles_approx(spark, odd).collect():
        values = sorted(v for v in pq.read_table(f"{odd}/{r['table_name']}.parquet",
                                                 columns=[r["column_name"]]).column(0).to_pylist() if v is not None)
        n = len(values)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_top_values_tie_order(spark):
    from rowsmith.operators.reports import top_values
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)], "k string")
    got = [(r["rank"], r["value"], r["rows"]) for r in top_values(df, "t", "k", 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]
    assert bag(top_values(df, "t", "k", 5).select("share").collect()) == bag([(0.25,), (0.25,), (0.125,)])
