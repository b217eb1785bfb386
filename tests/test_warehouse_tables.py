"""Customer summary, order history, copy comparison, named gates and per-push impact."""

import pytest

from comparing import assert_same_bag, bag
from rowsmith.operators.reports import copy_differences
from rowsmith.plans import customer, quality, sales
from rowsmith.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_summary_and_history_equal_their_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same_bag(customer.build_customer_summary(spark, root), root, customer.CUSTOMER_SUMMARY_SQL)
    assert_same_bag(sales.build_salesorder_history(spark, root), root, sales.SALESORDER_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sales_views_equal_their_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same_bag(sales.build_sales_views(spark, root), root, sales.SALES_VIEWS_SQL)


def test_sales_views_after_a_repeated_load(spark, small):
    items, orders = read_table(spark, small, "salesorderitems"), read_table(spark, small, "salesorders")
    once, twice = sales.sales_views(items, orders), sales.sales_views(items.union(items), orders.union(orders))
    assert bag(once.collect()) == bag(twice.collect())
    totals = once.groupBy("currency").pivot("view_name", sales.SALES_VIEWS).agg({"gross": "sum"}).collect()
    assert totals and all(len(set(row[1:])) == 1 for row in totals)


def test_copy_differences(spark):
    kind = "k string, a int, b string"
    source = spark.createDataFrame([("same", None, "x"), ("gone", 1, "x"), ("changed", 1, None), ("twice", 1, "x")], kind)
    copied = spark.createDataFrame([("same", None, "x"), ("new", 1, "x"), ("changed", 2, "y"), ("twice", 1, "x"), ("twice", 1, "x")], kind)
    found = {r["k"]: tuple(r)[1:] for r in copy_differences(source, copied, "k").collect()}
    assert found == {"gone": (1, 0, []), "new": (0, 1, []), "changed": (1, 1, ["a", "b"]), "twice": (1, 2, [])}
    assert copy_differences(source, source, "k").isEmpty()


def test_only_writes_whose_rules_all_pass_run(spark, small):
    ran = []
    rules = [(1, "good", "id-customers", ">", "0.00"), (2, "bad", "id-customers", ">", "0.00"), (3, "bad", "id-unknown", "<", "100.00")]
    rows = quality.gate_named_assets(spark, small, rules=rules, writes={name: lambda name=name: ran.append(name) for name in ("good", "bad")})
    assert ran == ["good"]
    assert {r["rule_id"]: (r["table_name"], r["condition_met"], r["write_runs"]) for r in rows.collect()} == {
        1: ("customers", True, True), 2: ("customers", True, False), 3: (None, False, False)}
