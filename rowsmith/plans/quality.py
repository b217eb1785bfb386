"""Quality jobs over the domain tables: scores, gates, profiles, quantiles, repeats, orphans, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import quality as Q
from rowsmith.operators.reports import (column_profile, money_quantiles, orphan_keys, repeated_rows,
                                        top_values_by_column, union_all)
from rowsmith.plans.customer import customer_summary
from rowsmith.session import checkpoint, run_folder
from rowsmith.sources import targets
from rowsmith.sources.tables import CUSTOMER_SOURCE_TABLES, DOMAIN_TABLES, read_table

#: Default gate: (rule_id, asset, operator, threshold).
DEFAULT_RULES = [(1, "customers", ">", "90.00"), (2, "customer_orders", "<", "0.00"),
                 (3, "customer_addresses", "=", "99.00")]

#: Columns each asset's score checks for nulls.
CHECKED_COLUMNS = {
    "customers": ["Email", "PhoneNumber"],
    "customer_orders": ["CustomerID", "TotalAmount"],
    "customer_addresses": ["CustomerID", "PostalCode"],
}

#: Tables that rules can name, each with its asset id and its four-part name.
NAMED_ASSETS = {table: (f"id-{table}", ("source", "sales", "dbo", table)) for table in ("customers", "customer_orders", "order_items")}

#: Rules of guarded writes: (rule_id, write, asset id or four-part name, operator, threshold).
NAMED_RULES = [(1, "summary", "id-customers", ">", "50.00"),
               (2, "summary", ("source", "sales", "dbo", "customer_orders"), ">", "30.00"),
               (3, "archive", "id-order_items", "=", "99.00"),
               (4, "archive", ("source", "sales", "old", "customers"), ">", "0.00"),
               (5, "archive", "id-returns", "<", "100.00")]

#: Money columns whose quantiles are reported.
MONEY_COLUMNS = [("customer_orders", "TotalAmount"), ("customer_payments", "PaymentAmount"),
                 ("order_items", "PricePerItem"), ("salesorders", "GROSSAMOUNT"), ("salesorderitems", "NETAMOUNT")]

#: References between domain tables: (child, column, parent, parent key).
REFERENCES = [
    ("customer_addresses", "CustomerID", "customers", "CustomerID"),
    ("customer_orders", "CustomerID", "customers", "CustomerID"),
    ("customer_support_tickets", "CustomerID", "customers", "CustomerID"),
    ("customer_payments", "OrderID", "customer_orders", "OrderID"),
    ("order_items", "OrderID", "customer_orders", "OrderID"),
    ("salesorderitems", "SALESORDERID", "salesorders", "SALESORDERID"),
    ("salesorders", "PARTNERID", "businesspartners", "PARTNERID"),
    ("lineage_edges", "src_asset_id", "lineage_assets", "asset_id"),
    ("lineage_edges", "dst_asset_id", "lineage_assets", "asset_id"),
]

#: Join key columns whose most frequent values are reported.
JOIN_KEYS = [("customer_addresses", "CustomerID"), ("customer_orders", "CustomerID"),
             ("customer_support_tickets", "CustomerID"), ("customer_payments", "OrderID"),
             ("order_items", "OrderID"), ("salesorderitems", "SALESORDERID"), ("salesorderitems", "PRODUCTID"),
             ("salesorders", "PARTNERID"), ("lineage_edges", "src_asset_id")]


def quality_scores(spark: SparkSession, source_root: str) -> DataFrame:
    """Per customer-source table: rows, rows without any null, and their percentage."""
    parts = [Q.score(read_table(spark, source_root, t), t) for t in CUSTOMER_SOURCE_TABLES]
    return union_all(parts).select(F.col("asset").alias("table_name"), "rows", "passing", "score")


def gated_load(spark: SparkSession, source_root: str, rules=None, checked=None, target: str | None = None) -> DataFrame:
    """Evaluate threshold rules on quality scores; run the guarded write only if all pass.

    The guarded write copies the scored customers table into ``target``; a
    failed gate leaves the target as it was.  Returns one row per rule.
    """
    checked = checked or CHECKED_COLUMNS
    rules_df = Q.rules_frame(spark, rules or DEFAULT_RULES)
    metrics = union_all([Q.score(read_table(spark, source_root, t), t, cols) for t, cols in checked.items()])
    evaluated = checkpoint(Q.evaluate_rules(rules_df, metrics))
    target = target or f"{run_folder(spark, 'gated_load')}/target/customers"
    Q.guarded(evaluated, lambda: targets.append(read_table(spark, source_root, "customers"), target))
    return evaluated


def gate_named_assets(spark: SparkSession, source_root: str, assets=None, rules=None, writes=None) -> DataFrame:
    """Run each guarded write only if all of its threshold rules pass; one row per rule.

    ``assets`` maps each table to its asset id and four-part name (connection, database, schema, table), and
    a rule names its table by either.  A rule for an unknown asset has no score and fails.  All rules are
    evaluated before the first write.  ``writes`` maps a write's name to a function without arguments.
    """
    assets, rules = assets or NAMED_ASSETS, rules or NAMED_RULES
    tables = {name: table for table, names in assets.items() for name in names}
    found = Q.rules_frame(spark, [(number, tables.get(asset), condition, threshold) for number, _, asset, condition, threshold in rules])
    scores = union_all([Q.score(read_table(spark, source_root, table), table) for table in assets])
    guards = spark.createDataFrame([(number, write) for number, write, *_ in rules], "rule_id int, guarded_write string")
    all_met = F.bool_and("condition_met").over(Window.partitionBy("guarded_write"))
    evaluated = checkpoint(Q.evaluate_rules(found, scores).join(guards, "rule_id").select(
        "rule_id", "guarded_write", F.col("asset").alias("table_name"), "condition", "threshold", "metric", "condition_met",
        all_met.alias("write_runs")))
    if writes is None:
        run = run_folder(spark, "gate_named_assets")
        writes = {"summary": lambda: targets.replace(customer_summary(spark, source_root), f"{run}/target/summary"),
                  "archive": lambda: targets.append(read_table(spark, source_root, "customers"), f"{run}/target/archive")}
    passed = {row["guarded_write"] for row in evaluated.where("write_runs").select("guarded_write").distinct().collect()}
    for name in sorted(passed):
        writes[name]()
    return evaluated


def profile_columns(spark: SparkSession, source_root: str) -> DataFrame:
    """Type and non-null count of every column of every domain table."""
    return union_all([column_profile(read_table(spark, source_root, t), t) for t in DOMAIN_TABLES])


def profile_columns_approx(spark: SparkSession, source_root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every column (HLL sketch, about 0.8% standard error)."""
    parts = [column_profile(read_table(spark, source_root, t), t, approx_lg_k=lg_k) for t in DOMAIN_TABLES]
    return union_all(parts).select("table_name", "column_name", "non_null", "approx_distinct")


def amount_quantiles_approx(spark: SparkSession, source_root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentiles of the main money columns (rank error n / accuracy)."""
    return union_all([money_quantiles(read_table(spark, source_root, t), t, c, accuracy) for t, c in MONEY_COLUMNS])


def repeated_rows_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact repeated rows and repeated first-column keys of every domain table."""
    return union_all([repeated_rows(read_table(spark, source_root, t), t) for t in DOMAIN_TABLES])


def orphan_keys_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Null and dangling references between domain tables."""
    return union_all([orphan_keys(read_table(spark, source_root, c), c, col, read_table(spark, source_root, p), p, pk)
                      for c, col, p, pk in REFERENCES])


def join_key_skew(spark: SparkSession, source_root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of every join key column, with their share of rows."""
    tables = list(dict.fromkeys(t for t, _ in JOIN_KEYS))
    return union_all([top_values_by_column(read_table(spark, source_root, t), t,
                                           [c for tt, c in JOIN_KEYS if tt == t], k) for t in tables])


def _score_sql(table: str, cond: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {cond}) AS passing, "
            f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(floor((20000 * count(*) FILTER (WHERE {cond}) + count(*)) "
            f"// (2 * count(*))) / 100 AS DECIMAL(5,2)) END AS score FROM {table}")


# Reference SQL (DuckDB).
QUALITY_SCORES_SQL = " UNION ALL ".join(
    _score_sql(t, "NOT (" + " OR ".join(f"{c} IS NULL" for c in cols) + ")")
    for t, cols in [
        ("customers", ["CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "JoinDate", "Status",
                       "LoyaltyPoints"]),
        ("customer_addresses", ["AddressID", "CustomerID", "Street", "City", "State", "PostalCode", "Country"]),
        ("customer_orders", ["OrderID", "CustomerID", "OrderDate", "OrderStatus", "TotalAmount"]),
        ("customer_payments", ["PaymentID", "OrderID", "PaymentDate", "PaymentAmount", "PaymentMethod"]),
        ("customer_support_tickets", ["TicketID", "CustomerID", "IssueType", "Description", "TicketDate",
                                      "ResolutionStatus"]),
        ("order_items", ["OrderItemID", "OrderID", "ProductName", "Quantity", "PricePerItem"]),
    ])

GATED_LOAD_SQL = """
WITH m AS (
  SELECT 'customers' AS asset, count(*) AS n, count(*) FILTER (WHERE Email IS NOT NULL AND PhoneNumber IS NOT NULL) AS p FROM customers
  UNION ALL SELECT 'customer_orders', count(*), count(*) FILTER (WHERE CustomerID IS NOT NULL AND TotalAmount IS NOT NULL) FROM customer_orders
  UNION ALL SELECT 'customer_addresses', count(*), count(*) FILTER (WHERE CustomerID IS NOT NULL AND PostalCode IS NOT NULL) FROM customer_addresses
), s AS (
  SELECT asset, CASE WHEN n = 0 THEN NULL ELSE CAST(floor((20000 * p + n) // (2 * n)) / 100 AS DECIMAL(5,2)) END AS metric FROM m
), r AS (
  SELECT * FROM (VALUES (1, 'customers', '>', 90.00), (2, 'customer_orders', '<', 0.00), (3, 'customer_addresses', '=', 99.00))
    t(rule_id, asset, condition, threshold)
)
SELECT CAST(r.rule_id AS INTEGER) AS rule_id, r.asset, r.condition, CAST(r.threshold AS DECIMAL(5,2)) AS threshold, s.metric,
  coalesce(CASE r.condition WHEN '<' THEN s.metric < r.threshold WHEN '>' THEN s.metric > r.threshold
                            ELSE s.metric = r.threshold END, false) AS condition_met
FROM r LEFT JOIN s USING (asset)
"""

#: First column of each domain table (the key the repeat report checks).
FIRST_COLUMNS = {"customers": "CustomerID", "customer_addresses": "AddressID", "customer_orders": "OrderID",
                 "customer_payments": "PaymentID", "customer_support_tickets": "TicketID",
                 "order_items": "OrderItemID", "retail_stage": "stage_file", "salesorders": "SALESORDERID",
                 "salesorderitems": "SALESORDERID", "businesspartners": "PARTNERID",
                 "lineage_assets": "asset_id", "lineage_edges": "src_asset_id"}

REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(DISTINCT {k}) FROM {t}) AS key_values, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys"
    for t, k in FIRST_COLUMNS.items())

ORPHAN_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, count(*) AS rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_rows, "
    f"count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_keys "
    f"FROM {c}"
    for c, col, p, pk in REFERENCES)

JOIN_KEY_SKEW_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(row_number() OVER (ORDER BY n DESC, k COLLATE \"C\") AS INTEGER) AS rank, k AS value, n AS rows, "
    f"CAST(n AS DOUBLE) / (SELECT count(*) FROM {t}) AS share "
    f"FROM (SELECT {c} AS k, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})) WHERE rank <= 5"
    for t, c in JOIN_KEYS)
