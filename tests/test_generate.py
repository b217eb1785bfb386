"""Generators: linkage, ranges, uniqueness and determinism under any partitioning."""

import datetime as dt

import pytest

from comparing import bag
from rowsmith.operators import generate as G
from rowsmith.plans import generate as P


@pytest.fixture(scope="module")
def customers(spark, small):
    return spark.read.parquet(f"{small}/customers.parquet")


def test_children_have_existing_parents(spark, small, customers):
    out = P.generate_orders(spark, small, n=500, seed=3)
    parents = {r[0] for r in customers.select("CustomerID").where("CustomerID IS NOT NULL").collect()}
    rows = out.collect()
    assert len(rows) == 500 and {r["CustomerID"] for r in rows} <= parents
    assert len({r["OrderID"] for r in rows}) == 500
    assert all(r["OrderID"] == r["OrderID"].lower() and len(r["OrderID"]) == 36 for r in rows)
    as_of = G.DEFAULT_AS_OF
    assert all(dt.date(as_of.year - 1, as_of.month, as_of.day) <= r["OrderDate"] <= as_of for r in rows)
    assert all(10 <= float(r["TotalAmount"]) <= 1000 for r in rows)
    assert {r["OrderStatus"] for r in rows} <= set(G.ORDER_STATUSES)


def test_same_rows_under_any_partitioning(spark, customers):
    a = G.generate_tickets(spark, customers, 300, 11)
    b = G.generate_tickets(spark, customers.repartition(7), 300, 11)
    c = G.generate_tickets(spark, customers, 300, 12)
    assert bag(a.collect()) == bag(b.collect())
    assert bag(a.collect()) != bag(c.collect())
    rows = a.collect()
    assert all(r["Description"].endswith(".") and r["Description"] for r in rows)
    assert all(None not in tuple(r) for r in rows)


def test_addresses_and_items(spark, small):
    addrs = P.generate_addresses(spark, small, n=200, seed=1).collect()
    assert all(len(r["State"]) == 2 and r["State"].isupper() and r["Street"] and r["PostalCode"] for r in addrs)
    items = P.generate_order_items(spark, small, n=200, seed=1).collect()
    assert all(1 <= r["Quantity"] <= 10 and 10 <= float(r["PricePerItem"]) <= 200 and " " not in r["ProductName"]
               for r in items)
    pays = P.generate_payments(spark, small, n=200, seed=1).collect()
    assert all(r["PaymentMethod"] in G.PAYMENT_METHODS for r in pays)


def test_no_parents_is_an_error(spark):
    empty = spark.createDataFrame([(None,)], "CustomerID string")
    with pytest.raises(G.NoParentsError):
        G.generate_addresses(spark, empty, 5, 1).collect()


def test_synthesized_columns_follow_source(spark, small, customers):
    out = P.synthesize_like_table(spark, small, n=20_000, seed=5)
    src = customers.collect()
    rows = out.collect()
    assert len(rows) == 20_000 and len({r["CustomerID"] for r in rows}) == 20_000
    assert not {r["CustomerID"] for r in rows} & {r["CustomerID"] for r in src}
    for col in ("FirstName", "Status", "Email"):
        src_vals = [r[col] for r in src]
        assert {r[col] for r in rows} <= set(src_vals)
        for value in set(src_vals):
            share_src = src_vals.count(value) / len(src_vals)
            share_out = sum(1 for r in rows if r[col] == value) / len(rows)
            assert abs(share_src - share_out) <= 0.02
    again = P.synthesize_like_table(spark, small, n=20_000, seed=5)
    assert bag(again.collect()) == bag(rows)


def test_sample_like_rows(spark, customers, tmp_path):
    out = P.append_sample_like(spark, customers, str(tmp_path / "target"), str(tmp_path / "stage"), n=25, seed=2)
    rows = out.collect()
    assert len(rows) == 25 and spark.read.parquet(str(tmp_path / "target")).count() == 25
    for col in ("FirstName", "Status", "LoyaltyPoints"):
        assert len({r[col] for r in rows}) <= 5
    with pytest.raises(Exception):
        P.append_sample_like(spark, customers.where("false"), str(tmp_path / "t2"), str(tmp_path / "s2"))


def test_linked_synthesis_keeps_links_and_rates(spark, small):
    stats = {(r["table_name"], r["side"]): r for r in P.synthesize_linked_sources(spark, small, scale=2.0).collect()}
    for table in ("customers", "customer_addresses", "customer_orders", "customer_payments",
                  "customer_support_tickets", "order_items"):
        src, gen = stats[(table, "source")], stats[(table, "generated")]
        assert gen["null_refs"] == 2 * src["null_refs"] and gen["orphan_rows"] == 2 * src["orphan_rows"]
        assert 1.3 * src["rows"] <= gen["rows"] <= 2.8 * src["rows"]


def test_seeded_sources_link_without_orphans(spark, tmp_path):
    root = str(tmp_path / "seed")
    P.seed_sources(spark, root, 200, seed=4)
    read = {t: spark.read.parquet(f"{root}/{t}") for t in ("customers", "customer_addresses", "customer_orders",
                                                          "customer_support_tickets", "customer_payments",
                                                          "order_items")}
    assert all(df.count() == 200 for df in read.values())
    for child, ref, parent in (("customer_addresses", "CustomerID", "customers"),
                               ("customer_orders", "CustomerID", "customers"),
                               ("customer_support_tickets", "CustomerID", "customers"),
                               ("customer_payments", "OrderID", "customer_orders"),
                               ("order_items", "OrderID", "customer_orders")):
        assert read[child].join(read[parent], ref, "left_anti").count() == 0


def test_new_keys_are_made_after_the_joins(spark):
    source = spark.createDataFrame([("k1", "a", 1), ("k2", "b", 2)], "key string, name string, n int")
    made = G.resample_like(spark, source, 20, 3, "key", "t")
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS key#") < plan.index("Join")
    assert made.select("key").distinct().count() == 20


def test_repeats_are_counted_with_nulls(spark):
    parents = spark.createDataFrame([("p",)], "p string")
    rows = [("p", None, "a"), ("p", "a", None), ("p", None, "a"), (None, "a", "a")]
    stats = G.link_stats(parents, "p", spark.createDataFrame(rows, "p string, x string, y string"), "p")
    assert stats == {"rows": 4, "nulls": 1, "orphans": 0, "repeat_share": 0.25}
