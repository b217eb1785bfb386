"""Generator jobs: synthetic linked rows and rows resembling the existing tables.

By default each generator makes as many rows as its table already holds, so
the work grows with the data; ``n``, ``seed`` and ``as_of`` are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import generate as G
from rowsmith.operators.load import EmptyInputError
from rowsmith.session import run_folder
from rowsmith.sources import csv_stage, targets
from rowsmith.sources.tables import read_table

DEFAULT_SEED = 7


def _n(spark: SparkSession, source_root: str, table: str, n: int | None) -> int:
    return n if n is not None else read_table(spark, source_root, table).count()


def generate_addresses(spark: SparkSession, source_root: str, n: int | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` addresses, each owned by an existing customer."""
    return G.generate_addresses(spark, read_table(spark, source_root, "customers"),
                                _n(spark, source_root, "customer_addresses", n), seed)


def generate_orders(spark: SparkSession, source_root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                    as_of: dt.date = G.DEFAULT_AS_OF) -> DataFrame:
    """``n`` orders, each placed by an existing customer, dated within the year up to ``as_of``."""
    return G.generate_orders(spark, read_table(spark, source_root, "customers"),
                             _n(spark, source_root, "customer_orders", n), seed, as_of)


def generate_payments(spark: SparkSession, source_root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                      as_of: dt.date = G.DEFAULT_AS_OF) -> DataFrame:
    """``n`` payments, each against an existing order, dated within six months up to ``as_of``."""
    return G.generate_payments(spark, read_table(spark, source_root, "customer_orders"),
                               _n(spark, source_root, "customer_payments", n), seed, as_of)


def generate_tickets(spark: SparkSession, source_root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                     as_of: dt.date = G.DEFAULT_AS_OF) -> DataFrame:
    """``n`` support tickets, each raised by an existing customer."""
    return G.generate_tickets(spark, read_table(spark, source_root, "customers"),
                              _n(spark, source_root, "customer_support_tickets", n), seed, as_of)


def generate_order_items(spark: SparkSession, source_root: str, n: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` order items, each belonging to an existing order."""
    return G.generate_order_items(spark, read_table(spark, source_root, "customer_orders"),
                                  _n(spark, source_root, "order_items", n), seed)


def synthesize_like_table(spark: SparkSession, source_root: str, n: int = 100_000,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customers resembling the table column by column, with fresh keys."""
    customers = read_table(spark, source_root, "customers")
    return G.resample_like(spark, customers, n, seed, "CustomerID", "customers_like")


def append_sample_like(spark: SparkSession, source: DataFrame, target: str, stage_folder: str, n: int = 10,
                       seed: int = DEFAULT_SEED, key: str = "CustomerID", sample_size: int = 5) -> DataFrame:
    """Model ``n`` new rows on a ``sample_size``-row preview and append them to ``target`` by name.

    The preview is the only data brought to the driver (at most
    ``sample_size`` rows).  The new rows are written as headered CSV first,
    then appended; an empty sample or an empty result fails before writing.
    """
    preview = source.limit(sample_size).collect()
    if not preview:
        raise EmptyInputError("no sample rows: nothing to model new rows on")
    if n <= 0:
        raise EmptyInputError("no rows requested")
    new_rows = G.like_sample(spark, preview, source.schema, n, seed, key, "sample_like")
    csv_stage.write_csv(new_rows, stage_folder)
    staged = csv_stage.read_csv(spark, stage_folder, source.schema)
    targets.ensure_table(spark, target, source.schema)
    targets.append_existing_by_name(spark, staged, target)
    return staged


def append_sample_like_customers(spark: SparkSession, source_root: str, n: int = 10,
                                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten new customers modelled on a five-row sample, appended to a customers target."""
    run = run_folder(spark, "sample_like_customers")
    return append_sample_like(spark, read_table(spark, source_root, "customers"), f"{run}/target/customers",
                              f"{run}/stage/customers", n, seed)


def synthesize_linked_sources(spark: SparkSession, source_root: str, scale: float = 2.0,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """A linked customer-source set ``scale`` times larger, written as Parquet tables in a run folder.

    Returns one row per generated table comparing it with its source: rows,
    null and orphan references, and exact repeated rows.
    """
    from rowsmith.sources.tables import CUSTOMER_SOURCE_TABLES
    run = run_folder(spark, "synthesize_linked")
    sources = {t: read_table(spark, source_root, t) for t in CUSTOMER_SOURCE_TABLES}

    def write(name: str, frame: DataFrame) -> DataFrame:
        targets.replace(frame, f"{run}/{name}")
        return targets.read_target(spark, f"{run}/{name}")

    learned: dict = {}
    made = G.synthesize_linked(spark, sources, scale, seed, write, learned)
    rows = []
    for name in CUSTOMER_SOURCE_TABLES:
        if name == "customers":
            generated = G.link_stats(made[name], "CustomerID", made[name], "CustomerID")
        else:
            _, ref, parent, parent_key = G.SOURCE_LINKS[name]
            generated = G.link_stats(made[parent], parent_key, made[name], ref)
        for label, stats in (("source", learned[name]), ("generated", generated)):
            if name == "customers":
                stats = dict(stats, nulls=0, orphans=0)
            rows.append((name, label, stats["rows"], stats["nulls"], stats["orphans"],
                         float(round(stats["repeat_share"], 6))))
    return spark.createDataFrame(rows, "table_name string, side string, rows bigint, null_refs bigint, "
                                       "orphan_rows bigint, repeat_share double")


def seed_sources(spark: SparkSession, target_root: str, n: int, seed: int = DEFAULT_SEED,
                 as_of: dt.date = G.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Generate the six linked customer-source tables and insert each into its target by name.

    Customers come first; addresses, orders and tickets draw their parents
    from the new customers, then payments and items from the new orders, so
    no generated row is an orphan.  Every table gets ``n`` rows.  Targets are
    created with the generated schema if absent.
    """
    made = {}

    def insert(name: str, frame: DataFrame) -> DataFrame:
        path = f"{target_root}/{name}"
        targets.ensure_table(spark, path, frame.schema)
        targets.append_existing_by_name(spark, frame, path)
        made[name] = frame
        return targets.read_target(spark, path)

    customers = insert("customers", G.generate_customers(spark, n, seed, as_of))
    insert("customer_addresses", G.generate_addresses(spark, customers, n, seed))
    orders = insert("customer_orders", G.generate_orders(spark, customers, n, seed, as_of))
    insert("customer_support_tickets", G.generate_tickets(spark, customers, n, seed, as_of))
    insert("customer_payments", G.generate_payments(spark, orders, n, seed, as_of))
    insert("order_items", G.generate_order_items(spark, orders, n, seed))
    return made
