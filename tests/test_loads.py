"""Staged, strict, skip-bad and direct loads: round trips, audits and rerun behaviour."""

import datetime as dt
from decimal import Decimal

import pytest

from comparing import assert_same_bag, bag
from rowsmith.operators import load as L
from rowsmith.operators.conform import conform_schema, declared_columns
from rowsmith.plans import customer, sales
from rowsmith.sources import csv_stage, targets

# Made-up text with every awkward case a CSV stage must carry unchanged.
AWKWARD = [None, "", " ", "a\"b", "x,y", "line\nbreak", "cr\r\nlf", "\ttab ", "\\N", "é漢字", "\\", '"',
           "  pad  ", "a\rb", "NULL", "00501"]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    rows = [(i, v, dt.date(2024, 1, 1 + i % 28) if i % 3 else None, Decimal("12.50") if i % 2 else None)
            for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "i int, s string, d date, m decimal(12,2)")
    path = str(tmp_path / "csv")
    csv_stage.write_csv(df, path, compression="gzip")
    back = csv_stage.read_csv(spark, path, df.schema)
    assert bag(back.collect()) == bag(df.collect())


def test_empty_extract_stages_header_only(spark, tmp_path):
    df = spark.createDataFrame([], "a string, b int")
    path = str(tmp_path / "empty")
    csv_stage.write_csv(df, path)
    assert csv_stage.read_csv(spark, path, df.schema).count() == 0
    texts = spark.read.text(path).collect()
    assert [r.value for r in texts] == ["a,b"]


def test_conform_rejects_bad_values(spark):
    specs = declared_columns([("n", "INT"), ("d", "DATE"), ("p", "DECIMAL(10,2)"), ("s", "VARCHAR(3)"),
                              ("bare", "DECIMAL")])
    df = spark.createDataFrame([("3.0", "2024-02-29", "12.5", "abc", "12.50"),
                                ("abc", "2024-02-30", "123456789.1", "abcd", None)],
                               "n string, d string, p string, s string, bare string")
    out = conform_schema(df, specs).collect()
    assert out[0]["_errors"] == [] and out[0]["n"] == 3 and str(out[0]["bare"]) == "12.50"
    assert out[1]["_errors"] == ["n:type", "d:type", "p:overflow", "s:length"]


def test_strict_append_fails_and_writes_nothing(spark, tmp_path):
    specs = declared_columns([("n", "INT")])
    target = str(tmp_path / "t")
    staged = spark.createDataFrame([("1",), ("x",)], "n string")
    with pytest.raises(L.StrictLoadError):
        L.strict_append(spark, staged, specs, target)
    assert targets.count_rows(spark, target) == 0
    audit = L.strict_append(spark, spark.createDataFrame([("1",), ("2",)], "n string"), specs, target)
    assert (audit.rows_before, audit.rows_loaded, audit.rows_after) == (0, 2, 2)


def test_skip_bad_load_counts_add_up(spark, tmp_path):
    specs = declared_columns([("n", "INT")])
    conformed = conform_schema(spark.createDataFrame([("1",), ("x",), ("3",)], "n string"), specs)
    audit = L.skip_bad_load(spark, conformed, specs, str(tmp_path / "t"))
    assert audit.rows_read == audit.rows_loaded + audit.rows_rejected == 3
    assert audit.rows_after == audit.rows_before + audit.rows_loaded == 2


def test_direct_append_skips_empty_and_appends_copies(spark, tmp_path):
    specs = declared_columns([("a", "STRING"), ("b", "INT")])
    target = str(tmp_path / "t")
    empty = L.direct_append(spark, spark.createDataFrame([], "x string, y int"), specs, target)
    assert empty.status == "skipped" and targets.count_rows(spark, target) == 0
    rows = spark.createDataFrame([("p", 1), ("q", None)], "x string, y int")
    L.direct_append(spark, rows, specs, target)
    second = L.direct_append(spark, rows, specs, target)
    assert second.rows_before == 2 and second.rows_after == 4


@pytest.mark.parametrize("name,sql", [
    ("load_customer_full_staged", customer.CUSTOMER_FULL_SQL),
    ("load_order_payments_staged", customer.ORDER_PAYMENTS_SQL),
    ("load_customer_tickets_staged", customer.CUSTOMER_TICKETS_SQL),
    ("append_customer_full_direct", customer.CUSTOMER_FULL_TEXT_SQL),
    ("append_order_payments_direct", customer.ORDER_PAYMENTS_SQL),
    ("append_customer_tickets_direct", customer.CUSTOMER_TICKETS_SQL),
    ("csv_round_trip_tickets", customer.TICKETS_ROUND_TRIP_SQL),
    ("extract_dropout_counts", customer.EXTRACT_DROPOUT_COUNTS_SQL),
    ("unpaid_orders", customer.UNPAID_ORDERS_SQL),
    ("reconcile_extract_loads", customer.RECONCILE_EXTRACT_LOADS_SQL),
])
def test_customer_jobs_match_sql(spark, odd, name, sql):
    assert_same_bag(getattr(customer, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("name,sql", [
    ("load_product_sales", sales.PRODUCT_SALES_SQL),
    ("load_sales_business", sales.SALES_BUSINESS_SQL),
    ("reverse_copy_partners", sales.REVERSE_COPY_PARTNERS_SQL),
])
def test_sales_jobs_match_sql(spark, odd, name, sql):
    assert_same_bag(getattr(sales, name)(spark, odd), odd, sql)


def test_staged_load_rerun_appends_again(spark, small, tmp_path):
    run = str(tmp_path / "run")
    first, target = customer.staged_load(spark, small, "customer_full", run)
    second, _ = customer.staged_load(spark, small, "customer_full", run)
    assert second.rows_before == first.rows_after
    assert second.rows_after == first.rows_after + second.rows_loaded


def test_reconciled_loads_go_on_after_an_extract_that_cannot_run(spark, small, tmp_path):
    for name in ("customers", "customer_addresses"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    got = {r["extract"]: tuple(r)[1:] for r in customer.reconcile_extract_loads(spark, str(tmp_path)).collect()}
    n = customer.customer_full(spark, small).count()
    assert got == {"customer_full": (n, n, n, "loaded"), "order_payments": (None, None, None, "failed"),
                   "customer_tickets": (None, None, None, "failed")}


def test_latest_snapshot_keeps_latest(spark):
    rows = [("A", None, 1), ("A", dt.date(2024, 1, 2), 2), ("A", dt.date(2024, 1, 1), 3),
            ("B", None, 4), ("B", None, 4)]
    df = spark.createDataFrame(rows, "SALESORDERID string, CHANGEDAT date, v int")
    got = {r["SALESORDERID"]: r["v"] for r in sales.latest_snapshot(df).collect()}
    assert got == {"A": 2, "B": 4}


def test_missing_extract_name_is_an_error():
    from rowsmith.operators.extracts import resolve_extract
    with pytest.raises(KeyError):
        resolve_extract("no_such_extract")
    with pytest.raises(ValueError):
        resolve_extract("x", config_text='{"staged": {"x": {"query": "SELECT 1", "target_schema": []}}}')
