"""Export the customer-source rows that break the sources' own rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.reports import union_all
from rowsmith.operators.row_checks import failing_rows
from rowsmith.session import run_folder
from rowsmith.sources import targets
from rowsmith.sources.tables import CUSTOMER_SOURCE_TABLES, read_table

#: What the columns of each table may hold; other columns fail only when null.
ALLOWED_VALUES = {
    "customers": {"Status": ("Active", "Inactive", "Pending"), "LoyaltyPoints": range(0, 5000)},
    "customer_addresses": {"State": "[A-Z]{2}"},
    "customer_orders": {"OrderStatus": ("Placed", "Shipped", "Delivered", "Cancelled"), "TotalAmount": range(10, 1000)},
    "customer_payments": {"PaymentAmount": range(10, 1000), "PaymentMethod": ("Credit Card", "PayPal", "Bank Transfer")},
    "customer_support_tickets": {"IssueType": ("Technical", "Billing", "Other"), "ResolutionStatus": ("Open", "Closed", "Pending")},
    "order_items": {"Quantity": range(1, 10), "PricePerItem": range(10, 200)},
}

#: The table that each reference column points to.
REFERENCED = {"CustomerID": "customers", "OrderID": "customer_orders"}


def export_failed_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Each failing row's table, first column and reasons.

    The rows themselves go to one rejects table per source table, with all columns.  Failing rows never fail the job.
    """
    run, found = run_folder(spark, "failed_rows"), []
    for table in CUSTOMER_SOURCE_TABLES:
        rows = read_table(spark, source_root, table)
        parents = {c: (read_table(spark, source_root, REFERENCED[c]), c) for c in rows.columns[1:] if c in REFERENCED}
        rejects = f"{run}/rejects/{table}"
        targets.append(failing_rows(rows, ALLOWED_VALUES[table], parents), rejects)
        found.append(targets.read_target(spark, rejects).select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), "failures"))
    return union_all(found)


def failed_rows_sql(table: str, columns: list[str], conditions: dict[str, str]) -> str:
    """DuckDB SQL for one table; ``conditions`` say when a column's value isn't allowed."""
    def failure(column: str) -> str:
        reference = REFERENCED.get(column) if column != columns[0] else None
        unknown = f"WHEN {column} NOT IN (SELECT {column} FROM {reference} WHERE {column} IS NOT NULL) THEN '{column}:reference' " if reference else ""
        value = f"WHEN {conditions[column]} THEN '{column}:value' " if column in conditions else ""
        return f"CASE WHEN {column} IS NULL THEN '{column}:null' {unknown}{value}END"

    return (f"SELECT '{table}' AS table_name, {columns[0]} AS row_id, failures FROM (SELECT {columns[0]}, "
            f"list_filter([{', '.join(map(failure, columns))}], lambda x: x IS NOT NULL) AS failures FROM {table}) WHERE len(failures) > 0")


FAILED_ROWS_SQL = " UNION ALL ".join(failed_rows_sql(*table) for table in [
    ("customers", ["CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "JoinDate", "Status", "LoyaltyPoints"],
     {"Status": "Status NOT IN ('Active', 'Inactive', 'Pending')", "LoyaltyPoints": "LoyaltyPoints NOT BETWEEN 0 AND 5000"}),
    ("customer_addresses", ["AddressID", "CustomerID", "Street", "City", "State", "PostalCode", "Country"],
     {"State": "NOT regexp_full_match(State, '[A-Z][A-Z]')"}),
    ("customer_orders", ["OrderID", "CustomerID", "OrderDate", "OrderStatus", "TotalAmount"],
     {"OrderStatus": "OrderStatus NOT IN ('Placed', 'Shipped', 'Delivered', 'Cancelled')", "TotalAmount": "TotalAmount NOT BETWEEN 10 AND 1000"}),
    ("customer_payments", ["PaymentID", "OrderID", "PaymentDate", "PaymentAmount", "PaymentMethod"],
     {"PaymentAmount": "PaymentAmount NOT BETWEEN 10 AND 1000", "PaymentMethod": "PaymentMethod NOT IN ('Credit Card', 'PayPal', 'Bank Transfer')"}),
    ("customer_support_tickets", ["TicketID", "CustomerID", "IssueType", "Description", "TicketDate", "ResolutionStatus"],
     {"IssueType": "IssueType NOT IN ('Technical', 'Billing', 'Other')", "ResolutionStatus": "ResolutionStatus NOT IN ('Open', 'Closed', 'Pending')"}),
    ("order_items", ["OrderItemID", "OrderID", "ProductName", "Quantity", "PricePerItem"],
     {"Quantity": "Quantity NOT BETWEEN 1 AND 10", "PricePerItem": "PricePerItem NOT BETWEEN 10 AND 200"}),
])
