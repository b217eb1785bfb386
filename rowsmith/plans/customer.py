"""Customer-source jobs: denormalising extracts, their staged and direct loads, checks.

Each job takes the folder holding the source tables and returns a lazy
DataFrame.  Load jobs write into a fresh run folder under the work root and
return the rows that run appended to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import load as L
from rowsmith.operators.extracts import check_runs, resolve_extract, run_extract, validate_extract
from rowsmith.operators.reports import dropout_counts, unpaid
from rowsmith.session import run_folder
from rowsmith.sources import csv_stage, targets
from rowsmith.sources.tables import read_table


def staged_load(spark: SparkSession, source_root: str, name: str, run: str | None = None):
    """Extract ``name``, stage it as gzip CSV, strictly append it; return (audit, target path)."""
    spec = resolve_extract(name, "staged")
    extract = check_runs(validate_extract(run_extract(spark, source_root, spec), spec))
    run = run or run_folder(spark, f"load_{name}")
    folder, extracted, staged = L.stage_and_count(extract, f"{run}/stage", name, spec.schema)
    target = f"{run}/target/{name}"
    audit = L.strict_append(spark, L.read_staged(spark, folder, list(spec.columns)), list(spec.columns), target, extracted, staged)
    return audit.publish(spark, f"{run}/audit/{name}"), target


def direct_load(spark: SparkSession, source_root: str, name: str, run: str | None = None):
    """Extract ``name`` and append it straight into its target; return (audit, target path)."""
    spec = resolve_extract(name, "direct")
    extract = check_runs(validate_extract(run_extract(spark, source_root, spec), spec))
    run = run or run_folder(spark, f"append_{name}")
    target = f"{run}/target/{name}"
    audit = L.direct_append(spark, extract, list(spec.columns), target).publish(spark, f"{run}/audit/{name}")
    return audit, target


def extract(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    """The named extract with its sources' own types, checked against its declared schema."""
    spec = resolve_extract(name, "staged")
    return validate_extract(run_extract(spark, source_root, spec), spec)


def customer_full(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per customer address with the customer's details; customers without an address drop out."""
    return extract(spark, source_root, "customer_full")


def order_payments(spark: SparkSession, source_root: str) -> DataFrame:
    """Each order item with its order and every payment of that order; unpaid orders drop out."""
    return extract(spark, source_root, "order_payments")


def customer_tickets(spark: SparkSession, source_root: str) -> DataFrame:
    """Each support ticket with the raising customer's details."""
    return extract(spark, source_root, "customer_tickets")


def load_customer_full_staged(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers joined to their addresses, staged and strictly appended to customer_full."""
    _, target = staged_load(spark, source_root, "customer_full")
    return targets.read_target(spark, target)


def load_order_payments_staged(spark: SparkSession, source_root: str) -> DataFrame:
    """Order items joined to orders and payments, staged and strictly appended to order_payments."""
    _, target = staged_load(spark, source_root, "order_payments")
    return targets.read_target(spark, target)


def load_customer_tickets_staged(spark: SparkSession, source_root: str) -> DataFrame:
    """Tickets with customer details, staged and strictly appended to customer_tickets."""
    _, target = staged_load(spark, source_root, "customer_tickets")
    return targets.read_target(spark, target)


def append_customer_full_direct(spark: SparkSession, source_root: str) -> DataFrame:
    """The customer-address join appended straight into an all-text target."""
    _, target = direct_load(spark, source_root, "customer_full")
    return targets.read_target(spark, target)


def append_order_payments_direct(spark: SparkSession, source_root: str) -> DataFrame:
    """The item-order-payment join appended straight into its target."""
    _, target = direct_load(spark, source_root, "order_payments")
    return targets.read_target(spark, target)


def append_customer_tickets_direct(spark: SparkSession, source_root: str) -> DataFrame:
    """Tickets with customer details appended straight into their target."""
    _, target = direct_load(spark, source_root, "customer_tickets")
    return targets.read_target(spark, target)


def reconciled_load(spark: SparkSession, source_root: str, name: str) -> tuple:
    """Load extract ``name`` into an empty target; return its name, rows extracted, staged and loaded, and the status.

    Staged records are counted from the staged files, apart from the extract and the load, and nothing is
    loaded unless both counts agree.  An extract that can't run has no counts.
    """
    spec = resolve_extract(name, "staged")
    try:
        rows = check_runs(validate_extract(run_extract(spark, source_root, spec), spec))
    except Exception:  # a missing table or column, or a failing expression
        return name, None, None, None, "failed"
    run = run_folder(spark, f"reconcile_{name}")
    folder, extracted, staged = L.stage_and_count(rows, f"{run}/stage", name, spec.schema)
    loaded = 0
    if staged == extracted:
        try:
            audit = L.strict_append(spark, L.read_staged(spark, folder, list(spec.columns)), list(spec.columns), f"{run}/target/{name}")
            loaded = audit.rows_after - audit.rows_before
        except L.StrictLoadError:
            return name, extracted, staged, 0, "failed"
    return name, extracted, staged, loaded, "loaded" if extracted == staged == loaded else "failed"


def reconcile_extract_loads(spark: SparkSession, source_root: str) -> DataFrame:
    """Run the three staged loads and compare, per extract, the rows extracted, staged and loaded."""
    rows = [reconciled_load(spark, source_root, name) for name in ("customer_full", "order_payments", "customer_tickets")]
    return spark.createDataFrame(rows, "extract string, rows_extracted bigint, rows_staged bigint, rows_loaded bigint, status string")


def csv_round_trip_tickets(spark: SparkSession, source_root: str) -> DataFrame:
    """Support tickets written as headered CSV and read back with their own schema."""
    tickets = read_table(spark, source_root, "customer_support_tickets")
    folder = f"{run_folder(spark, 'csv_round_trip')}/customer_support_tickets"
    csv_stage.write_csv(tickets, folder)
    return csv_stage.read_csv(spark, folder, tickets.schema)


def extract_dropout_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Per join extract and input table: rows that contribute to no output row."""
    t = {name: read_table(spark, source_root, name) for name in (
        "customers", "customer_addresses", "customer_orders", "customer_payments",
        "customer_support_tickets", "order_items")}
    return dropout_counts([
        ("customer_full", [("customers", t["customers"], "CustomerID"),
                           ("customer_addresses", t["customer_addresses"], "CustomerID")]),
        ("order_payments", [("order_items", t["order_items"], "OrderID"),
                            ("customer_orders", t["customer_orders"], "OrderID"),
                            ("customer_payments", t["customer_payments"], "OrderID")]),
        ("customer_tickets", [("customer_support_tickets", t["customer_support_tickets"], "CustomerID"),
                              ("customers", t["customers"], "CustomerID")]),
    ])


def payment_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Each order's total against the sum of its payments, with payments of unknown orders.

    Repeated rows of an order or payment count once.  Payments are summed per order before the join,
    so an order with very many payments is one row in it.
    """
    orders = read_table(spark, source_root, "customer_orders").where("OrderID is not null").groupBy("OrderID").agg(
        F.first("TotalAmount", ignorenulls=True).alias("order_total"), F.lit(True).alias("known"))
    payments = read_table(spark, source_root, "customer_payments").groupBy("PaymentID").agg(
        F.first("OrderID").alias("OrderID"), F.first("PaymentAmount").alias("PaymentAmount"))
    sums = payments.groupBy("OrderID").agg(F.count(F.lit(1)).alias("payments"), F.sum("PaymentAmount").alias("paid"))
    both = orders.join(sums, "OrderID", "full").withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(22,2)"))
    status = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("payments").isNull(), "unpaid")
              .when(F.col("order_total").isNull(), "no_total").when(F.col("paid") < F.col("order_total"), "underpaid")
              .when(F.col("paid") == F.col("order_total"), "paid").otherwise("overpaid"))
    return both.select("OrderID", "order_total", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), "paid", status.alias("status"))


def customer_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per customer with the totals of their addresses, orders, payments and support tickets.

    Repeated rows of a key count once.  Every table is summed to one row per join key before it is joined,
    so no total multiplies another and a busy customer is one row in each join.
    """
    def once(table: str, key: str) -> DataFrame:
        return read_table(spark, source_root, table).dropDuplicates([key])

    addresses = once("customer_addresses", "AddressID").groupBy("CustomerID").agg(F.count(F.lit(1)).alias("addresses"))
    tickets = once("customer_support_tickets", "TicketID").groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("ResolutionStatus") == "Open").alias("open_tickets"))
    paid = once("customer_payments", "PaymentID").groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("PaymentAmount").alias("paid_amount"))
    orders = once("customer_orders", "OrderID").join(paid, "OrderID", "left").groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("ordered_amount"),
        F.max("OrderDate").alias("last_order_date"), F.sum("payments").alias("payments"),
        F.sum("paid_amount").alias("paid_amount"))
    rows = read_table(spark, source_root, "customers").select("CustomerID").distinct()
    for totals in (addresses, orders, tickets):
        rows = rows.join(totals, "CustomerID", "left")

    def filled(name: str, kind: str = "bigint"):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return rows.select("CustomerID", filled("addresses"), filled("orders"), filled("ordered_amount", "decimal(22,2)"),
                       "last_order_date", filled("payments"), filled("paid_amount", "decimal(22,2)"),
                       filled("tickets"), filled("open_tickets"))


def build_customer_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """The customer summary, written to its target table."""
    target = f"{run_folder(spark, 'customer_summary')}/target/customer_summary"
    targets.replace(customer_summary(spark, source_root), target)
    return targets.read_target(spark, target)


def unpaid_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders with no payment: the rows the order-payment extract drops."""
    return unpaid(read_table(spark, source_root, "customer_orders"),
                  read_table(spark, source_root, "customer_payments"), "OrderID")


# Reference SQL (DuckDB, over views named like the source tables) stating what
# the extracts return.  Dates become yyyy-MM-dd text as the loads write them.
CUSTOMER_FULL_SQL = """
SELECT c.CustomerID, c.FirstName, c.LastName, c.Email, c.PhoneNumber,
       strftime(c.JoinDate, '%Y-%m-%d') AS JoinDate, c.Status, c.LoyaltyPoints,
       a.AddressID, a.Street, a.City, a.State, a.PostalCode, a.Country
FROM customers c JOIN customer_addresses a ON c.CustomerID = a.CustomerID
"""

CUSTOMER_FULL_TEXT_SQL = """
SELECT c.CustomerID, c.FirstName, c.LastName, c.Email, c.PhoneNumber,
       strftime(c.JoinDate, '%Y-%m-%d') AS JoinDate, c.Status, CAST(c.LoyaltyPoints AS VARCHAR) AS LoyaltyPoints,
       a.AddressID, a.Street, a.City, a.State, a.PostalCode, a.Country
FROM customers c JOIN customer_addresses a ON c.CustomerID = a.CustomerID
"""

ORDER_PAYMENTS_SQL = """
SELECT i.OrderItemID, i.OrderID, i.ProductName, i.Quantity, CAST(i.PricePerItem AS DECIMAL(18,2)) AS PricePerItem,
       o.CustomerID, strftime(o.OrderDate, '%Y-%m-%d') AS OrderDate, o.OrderStatus,
       CAST(o.TotalAmount AS DECIMAL(18,2)) AS TotalAmount, p.PaymentID,
       strftime(p.PaymentDate, '%Y-%m-%d') AS PaymentDate, CAST(p.PaymentAmount AS DECIMAL(18,2)) AS PaymentAmount,
       p.PaymentMethod
FROM order_items i JOIN customer_orders o ON i.OrderID = o.OrderID
JOIN customer_payments p ON o.OrderID = p.OrderID
"""

CUSTOMER_TICKETS_SQL = """
SELECT t.TicketID, t.CustomerID, t.IssueType, t.Description, strftime(t.TicketDate, '%Y-%m-%d') AS TicketDate,
       t.ResolutionStatus, c.FirstName, c.LastName, c.Email, c.PhoneNumber,
       strftime(c.JoinDate, '%Y-%m-%d') AS JoinDate, c.Status, c.LoyaltyPoints
FROM customer_support_tickets t JOIN customers c ON t.CustomerID = c.CustomerID
"""

TICKETS_ROUND_TRIP_SQL = "SELECT * FROM customer_support_tickets"

UNPAID_ORDERS_SQL = """
SELECT o.* FROM customer_orders o
WHERE o.OrderID IS NULL OR NOT EXISTS (SELECT 1 FROM customer_payments p WHERE p.OrderID = o.OrderID)
"""

EXTRACT_DROPOUT_COUNTS_SQL = """
WITH k AS (
  SELECT OrderID FROM (SELECT DISTINCT OrderID FROM order_items WHERE OrderID IS NOT NULL)
  INTERSECT SELECT OrderID FROM customer_orders
  INTERSECT SELECT OrderID FROM customer_payments
)
SELECT 'customer_full' AS extract, 'customers' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM customer_addresses WHERE CustomerID IS NOT NULL)) AS dropped_rows
FROM customers
UNION ALL
SELECT 'customer_full', 'customer_addresses', count(*),
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM customers WHERE CustomerID IS NOT NULL))
FROM customer_addresses
UNION ALL
SELECT 'order_payments', 'order_items', count(*), count(*) FILTER (WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM k)) FROM order_items
UNION ALL
SELECT 'order_payments', 'customer_orders', count(*), count(*) FILTER (WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM k)) FROM customer_orders
UNION ALL
SELECT 'order_payments', 'customer_payments', count(*), count(*) FILTER (WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM k)) FROM customer_payments
UNION ALL
SELECT 'customer_tickets', 'customer_support_tickets', count(*),
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM customers WHERE CustomerID IS NOT NULL))
FROM customer_support_tickets
UNION ALL
SELECT 'customer_tickets', 'customers', count(*),
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM customer_support_tickets WHERE CustomerID IS NOT NULL))
FROM customers
"""

CUSTOMER_FULL_EXTRACT_SQL = """
SELECT c.CustomerID, c.FirstName, c.LastName, c.Email, c.PhoneNumber, c.JoinDate, c.Status, c.LoyaltyPoints,
       a.AddressID, a.Street, a.City, a.State, a.PostalCode, a.Country
FROM customers c JOIN customer_addresses a ON c.CustomerID = a.CustomerID
"""

ORDER_PAYMENTS_EXTRACT_SQL = """
SELECT i.OrderItemID, i.OrderID, i.ProductName, i.Quantity, i.PricePerItem, o.CustomerID, o.OrderDate,
       o.OrderStatus, o.TotalAmount, p.PaymentID, p.PaymentDate, p.PaymentAmount, p.PaymentMethod
FROM order_items i JOIN customer_orders o ON i.OrderID = o.OrderID
JOIN customer_payments p ON o.OrderID = p.OrderID
"""

CUSTOMER_TICKETS_EXTRACT_SQL = """
SELECT t.TicketID, t.CustomerID, t.IssueType, t.Description, t.TicketDate, t.ResolutionStatus, c.FirstName,
       c.LastName, c.Email, c.PhoneNumber, c.JoinDate, c.Status, c.LoyaltyPoints
FROM customer_support_tickets t JOIN customers c ON t.CustomerID = c.CustomerID
"""

CUSTOMER_SUMMARY_SQL = """
WITH a AS (SELECT CustomerID, count(DISTINCT AddressID) AS addresses FROM customer_addresses GROUP BY 1),
t AS (SELECT CustomerID, count(DISTINCT TicketID) AS tickets,
        count(DISTINCT TicketID) FILTER (WHERE ResolutionStatus = 'Open') AS open_tickets
      FROM customer_support_tickets GROUP BY 1),
o AS (SELECT DISTINCT OrderID, CustomerID, OrderDate, TotalAmount FROM customer_orders),
s AS (SELECT CustomerID, count(*) AS orders, sum(TotalAmount) AS ordered_amount, max(OrderDate) AS last_order_date FROM o GROUP BY 1),
p AS (SELECT o.CustomerID, count(*) AS payments, sum(PaymentAmount) AS paid_amount
      FROM (SELECT DISTINCT PaymentID, OrderID, PaymentAmount FROM customer_payments) JOIN o USING (OrderID) GROUP BY 1)
SELECT c.CustomerID, coalesce(addresses, 0) AS addresses, coalesce(orders, 0) AS orders,
  coalesce(ordered_amount, 0) AS ordered_amount, last_order_date, coalesce(payments, 0) AS payments,
  coalesce(paid_amount, 0) AS paid_amount, coalesce(tickets, 0) AS tickets, coalesce(open_tickets, 0) AS open_tickets
FROM (SELECT DISTINCT CustomerID FROM customers) c LEFT JOIN a USING (CustomerID) LEFT JOIN s USING (CustomerID)
LEFT JOIN p USING (CustomerID) LEFT JOIN t USING (CustomerID)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT OrderID, any_value(TotalAmount) AS order_total FROM customer_orders WHERE OrderID IS NOT NULL GROUP BY OrderID),
p AS (SELECT PaymentID, any_value(OrderID) AS OrderID, any_value(PaymentAmount) AS amount FROM customer_payments GROUP BY PaymentID),
s AS (SELECT OrderID, count(*) AS payments, coalesce(sum(amount), 0) AS paid FROM p GROUP BY OrderID)
SELECT coalesce(o.OrderID, s.OrderID) AS OrderID, order_total, coalesce(payments, 0) AS payments,
  CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid,
  CASE WHEN o.OrderID IS NULL THEN 'unknown_order' WHEN payments IS NULL THEN 'unpaid' WHEN order_total IS NULL THEN 'no_total'
       WHEN paid < order_total THEN 'underpaid' WHEN paid = order_total THEN 'paid' ELSE 'overpaid' END AS status
FROM o FULL JOIN s ON o.OrderID = s.OrderID
"""

RECONCILE_EXTRACT_LOADS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS extract, count(*) AS rows_extracted, count(*) AS rows_staged, count(*) AS rows_loaded, 'loaded' AS status FROM ({sql})"
    for name, sql in (("customer_full", CUSTOMER_FULL_SQL), ("order_payments", ORDER_PAYMENTS_SQL), ("customer_tickets", CUSTOMER_TICKETS_SQL)))
