"""Named source tables: one Parquet file (or folder) per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The six linked customer-source tables.
CUSTOMER_SOURCE_TABLES = (
    "customers", "customer_addresses", "customer_orders",
    "customer_payments", "customer_support_tickets", "order_items",
)

#: Every table the loading jobs receive, in the order reports list them.
DOMAIN_TABLES = CUSTOMER_SOURCE_TABLES + (
    "retail_stage", "salesorders", "salesorderitems", "businesspartners",
    "lineage_assets", "lineage_edges",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose tables as temporary views so named SQL extracts can refer to them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before per-row CPU work (parsing, type checks, compressed CSV writes).

    The rebalance is part of the query that uses it, so nothing runs early, and its number of tasks
    follows the data's size at run time.
    """
    return df.hint("rebalance")
