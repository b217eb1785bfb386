"""Sales-order jobs: product totals, the denormalised sales table, snapshots, copy-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import load as L
from rowsmith.operators.conform import declared_columns, spark_schema
from rowsmith.operators.extracts import project_positional
from rowsmith.session import checkpoint, new_run_id, run_folder
from rowsmith.sources import csv_stage, targets
from rowsmith.sources.tables import read_table

PRODUCT_SALES_COLUMNS = [("PRODUCTID", "STRING"), ("total_amount", "DECIMAL(24,2)"),
                         ("total_net_amount", "DECIMAL(24,2)"), ("total_tax", "DECIMAL(24,2)")]

ORDER_COLUMNS = ["SALESORDERID", "CREATEDBY", "CREATEDAT", "CHANGEDBY", "CHANGEDAT", "FISCVARIANT",
                 "FISCALYEARPERIOD", "NOTEID", "PARTNERID", "SALESORG", "CURRENCY", "GROSSAMOUNT",
                 "NETAMOUNT", "TAXAMOUNT", "LIFECYCLESTATUS", "BILLINGSTATUS", "DELIVERYSTATUS"]
ITEM_COLUMNS = ["SALESORDERITEM", "PRODUCTID", "CURRENCY", "GROSSAMOUNT", "NETAMOUNT", "TAXAMOUNT",
                "ITEMATPSTATUS", "OPITEMPOS", "QUANTITY", "QUANTITYUNIT", "DELIVERYDATE"]
PARTNER_COLUMNS = ["PARTNERID", "PARTNERROLE", "EMAILADDRESS", "PHONENUMBER", "FAXNUMBER", "WEBADDRESS",
                   "ADDRESSID", "COMPANYNAME", "LEGALFORM", "CREATEDBY", "CREATEDAT", "CHANGEDBY",
                   "CHANGEDAT", "CURRENCY"]
#: Columns whose names collide across the three tables get a prefix.
ORDER_RENAMES = {"CURRENCY": "ORDER_CURRENCY", "GROSSAMOUNT": "ORDER_GROSSAMOUNT",
                 "NETAMOUNT": "ORDER_NETAMOUNT", "TAXAMOUNT": "ORDER_TAXAMOUNT"}
ITEM_RENAMES = {"CURRENCY": "ITEM_CURRENCY", "GROSSAMOUNT": "ITEM_GROSSAMOUNT",
                "NETAMOUNT": "ITEM_NETAMOUNT", "TAXAMOUNT": "ITEM_TAXAMOUNT"}
PARTNER_RENAMES = {"PARTNERID": "BUSINESSPARTNER_ID", "CREATEDBY": "BP_CREATEDBY", "CREATEDAT": "BP_CREATEDAT",
                   "CHANGEDBY": "BP_CHANGEDBY", "CHANGEDAT": "BP_CHANGEDAT", "CURRENCY": "BUSINESSPARTNER_CURRENCY"}


def product_totals(items: DataFrame) -> DataFrame:
    """Gross, net and tax summed per product as exact decimals; a null product is its own group."""
    return items.groupBy("PRODUCTID").agg(F.sum("GROSSAMOUNT"), F.sum("NETAMOUNT"), F.sum("TAXAMOUNT"))


def sales_business(orders: DataFrame, items: DataFrame, partners: DataFrame) -> DataFrame:
    """Orders inner-joined to their items, then left-joined to partners: 42 columns.

    Catalyst picks the join strategies: partners are broadcast only when
    their measured size is under the broadcast threshold, and AQE splits the
    partition of a hot partner id.
    """
    o = orders.select(*[F.col(c).alias(ORDER_RENAMES.get(c, c)) for c in ORDER_COLUMNS])
    i = items.select(F.col("SALESORDERID").alias("_item_order"),
                     *[F.col(c).alias(ITEM_RENAMES.get(c, c)) for c in ITEM_COLUMNS])
    p = partners.select(*[F.col(c).alias(PARTNER_RENAMES.get(c, c)) for c in PARTNER_COLUMNS])
    joined = (o.join(i, o["SALESORDERID"] == i["_item_order"], "inner")
              .join(p, o["PARTNERID"] == p["BUSINESSPARTNER_ID"], "left"))
    cols = ([ORDER_RENAMES.get(c, c) for c in ORDER_COLUMNS] + [ITEM_RENAMES.get(c, c) for c in ITEM_COLUMNS]
            + [PARTNER_RENAMES.get(c, c) for c in PARTNER_COLUMNS])
    return joined.select(*cols)


def sales_business_specs(orders: DataFrame, items: DataFrame, partners: DataFrame):
    """Declared target columns of the sales business table: the sources' own types."""
    types = {}
    for df, renames, cols in ((orders, ORDER_RENAMES, ORDER_COLUMNS), (items, ITEM_RENAMES, ITEM_COLUMNS),
                              (partners, PARTNER_RENAMES, PARTNER_COLUMNS)):
        for c in cols:
            types[renames.get(c, c)] = df.schema[c].dataType.simpleString().upper()
    names = ([ORDER_RENAMES.get(c, c) for c in ORDER_COLUMNS] + [ITEM_RENAMES.get(c, c) for c in ITEM_COLUMNS]
             + [PARTNER_RENAMES.get(c, c) for c in PARTNER_COLUMNS])
    return declared_columns([(n, types[n]) for n in names])


def stage_and_strict_append(spark: SparkSession, df: DataFrame, specs, name: str, run: str):
    """Name columns by position, stage as gzip CSV, then strictly append into the existing target."""
    named = project_positional(df, [s.name for s in specs])
    folder = L.stage_extract(named, f"{run}/stage", new_run_id(), name)
    target = f"{run}/target/{name}"
    targets.ensure_table(spark, target, spark_schema(specs))
    audit = L.strict_append(spark, L.read_staged(spark, folder, specs), specs, target)
    audit.publish(spark, f"{run}/audit/{name}")
    return audit, target


def product_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Gross, net and tax totals per product over all sales order items."""
    return project_positional(product_totals(read_table(spark, source_root, "salesorderitems")),
                              [name for name, _ in PRODUCT_SALES_COLUMNS])


def sales_business_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """The 42-column denormalised order, item and partner rows, without loading them."""
    return sales_business(read_table(spark, source_root, "salesorders"),
                          read_table(spark, source_root, "salesorderitems"),
                          read_table(spark, source_root, "businesspartners"))


def load_product_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Per-product totals of all sales order items, staged and appended to the product sales target."""
    specs = declared_columns(PRODUCT_SALES_COLUMNS)
    totals = product_totals(read_table(spark, source_root, "salesorderitems"))
    _, target = stage_and_strict_append(spark, totals, specs, "PRODUCT_SALES", run_folder(spark, "product_sales"))
    return targets.read_target(spark, target)


def load_sales_business(spark: SparkSession, source_root: str) -> DataFrame:
    """Sales orders with items and partners, staged and appended to the sales business target."""
    so = read_table(spark, source_root, "salesorders")
    si = read_table(spark, source_root, "salesorderitems")
    bp = read_table(spark, source_root, "businesspartners")
    specs = sales_business_specs(so, si, bp)
    _, target = stage_and_strict_append(spark, sales_business(so, si, bp), specs, "SALES_BUSINESS",
                                        run_folder(spark, "sales_business"))
    return targets.read_target(spark, target)


def latest_snapshot(orders: DataFrame, key: str = "SALESORDERID", version: str = "CHANGEDAT") -> DataFrame:
    """One row per key: the row with the greatest ``version`` (null counts as earliest).

    ``max`` over a struct led by the version picks the latest row with a
    partial (map-side) aggregate, so repeated snapshots shrink before the
    shuffle; exact repeats collapse.
    """
    others = [c for c in orders.columns if c not in (key, version)]
    best = orders.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in [version] + others]).select(*orders.columns)


def latest_salesorder_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    """The latest version of each sales order among appended snapshots."""
    return latest_snapshot(read_table(spark, source_root, "salesorders"))


def version_history(orders: DataFrame, key: str = "SALESORDERID", version: str = "CHANGEDAT") -> DataFrame:
    """Every distinct version with ``valid_to``, the next later ``version`` of its key, and ``is_current``.

    A null ``version`` is the earliest.  Only the distinct dates of a key are ordered; rows that share a
    date all stay and share the end of their validity.
    """
    dates = orders.select(key, version).distinct()
    following = F.lead(version).over(Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first()))
    ends = dates.select(F.col(key).alias("_key"), F.col(version).alias("_from"), following.alias("valid_to"))
    rows = orders.distinct()
    joined = rows.join(ends, (rows[key] == ends["_key"]) & rows[version].eqNullSafe(ends["_from"]))
    return joined.select(*orders.columns, "valid_to", F.col("valid_to").isNull().alias("is_current"))


def build_salesorder_history(spark: SparkSession, source_root: str) -> DataFrame:
    """The version history of all sales order snapshots, written to its target table."""
    target = f"{run_folder(spark, 'salesorder_history')}/target/salesorder_history"
    targets.replace(version_history(read_table(spark, source_root, "salesorders")), target)
    return targets.read_target(spark, target)


SALESORDER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM salesorders)
SELECT *, valid_to IS NULL AS is_current
FROM (SELECT v.*, (SELECT min(l.CHANGEDAT) FROM salesorders l WHERE l.SALESORDERID = v.SALESORDERID
                   AND (v.CHANGEDAT IS NULL OR l.CHANGEDAT > v.CHANGEDAT)) AS valid_to FROM v)
"""


SALES_VIEWS = ["employee_sales_vw", "product_sales_vw", "total_sales_vw"]


def sales_views(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales totals per currency by employee, by product and over all, told apart by ``view_name``.

    Lines that were loaded more than once count once.  The employee is who created the order, by its latest
    snapshot.  Unknown employees, products and currencies are null and form groups of their own.

    Lines are shuffled once, by order: that also brings repeated lines together.  All views come from one
    pass over them.
    """
    lines = items.repartition("SALESORDERID").distinct()
    creators = orders.groupBy("SALESORDERID").agg(F.max(F.struct("CHANGEDAT", "CREATEDBY"))["CREATEDBY"].alias("employee"))
    sold = lines.join(creators, "SALESORDERID", "left").select(
        "employee", F.col("PRODUCTID").alias("product"), F.col("CURRENCY").alias("currency"), "GROSSAMOUNT", "NETAMOUNT", "TAXAMOUNT")
    totals = sold.groupingSets([["employee", "currency"], ["product", "currency"], ["currency"]], "employee", "product", "currency").agg(
        F.grouping("employee").alias("no_employee"), F.grouping("product").alias("no_product"), F.count("*").alias("lines"),
        F.sum("GROSSAMOUNT").alias("gross"), F.sum("NETAMOUNT").alias("net"), F.sum("TAXAMOUNT").alias("tax"))
    by_employee, by_product, overall = map(F.lit, SALES_VIEWS)
    view = F.when(F.col("no_employee") == 0, by_employee).when(F.col("no_product") == 0, by_product).otherwise(overall)
    return totals.select(view.alias("view_name"), F.coalesce("employee", "product").alias("member"), "currency", "lines", "gross", "net", "tax")


def build_sales_views(spark: SparkSession, source_root: str) -> DataFrame:
    """The employee, product and total sales views, each rebuilt in a table of its own; returns the rows of all three."""
    totals = checkpoint(sales_views(read_table(spark, source_root, "salesorderitems"), read_table(spark, source_root, "salesorders")))
    run = run_folder(spark, "sales_views")
    for view in SALES_VIEWS:
        targets.replace(totals.where(F.col("view_name") == view), f"{run}/target/{view}")
    employees, products, overall = (targets.read_target(spark, f"{run}/target/{view}") for view in SALES_VIEWS)
    return employees.union(products).union(overall)


SALES_VIEWS_SQL = """
WITH creators AS (
  SELECT SALESORDERID, CREATEDBY FROM salesorders
  QUALIFY row_number() OVER (PARTITION BY SALESORDERID ORDER BY CHANGEDAT DESC NULLS LAST, CREATEDBY DESC NULLS LAST) = 1),
sold AS (
  SELECT l.*, c.CREATEDBY FROM (SELECT DISTINCT * FROM salesorderitems) l LEFT JOIN creators c ON l.SALESORDERID = c.SALESORDERID),
members AS (
  SELECT 'employee_sales_vw' AS view_name, CREATEDBY AS member, * FROM sold
  UNION ALL SELECT 'product_sales_vw', PRODUCTID, * FROM sold
  UNION ALL SELECT 'total_sales_vw', NULL, * FROM sold)
SELECT view_name, member, CURRENCY AS currency, count(*) AS lines, sum(GROSSAMOUNT) AS gross, sum(NETAMOUNT) AS net, sum(TAXAMOUNT) AS tax
FROM members GROUP BY view_name, member, CURRENCY
"""


def reverse_copy(spark: SparkSession, source: DataFrame, target: str, stage_folder: str) -> DataFrame:
    """Copy a whole table into an existing target through a headered CSV stage, binding by name.

    The stage is read back with the target's declared types, never inferred
    ones, so leading zeros, padding and empty strings survive.
    """
    if not targets.table_exists(spark, target):
        raise FileNotFoundError(f"target {target} does not exist; nothing written")
    csv_stage.write_csv(source, stage_folder)
    staged = csv_stage.read_csv(spark, stage_folder, csv_stage.all_text_schema(source.schema))
    return targets.append_existing_by_name(spark, staged, target)


def reverse_copy_partners(spark: SparkSession, source_root: str) -> DataFrame:
    """Business partners copied back into an existing source-system table by column name."""
    bp = read_table(spark, source_root, "businesspartners")
    run = run_folder(spark, "reverse_copy_partners")
    target = f"{run}/target/businesspartners"
    targets.ensure_table(spark, target, bp.schema)
    reverse_copy(spark, bp, target, f"{run}/stage/businesspartners")
    return targets.read_target(spark, target)


PRODUCT_SALES_SQL = """
SELECT PRODUCTID, sum(GROSSAMOUNT) AS total_amount, sum(NETAMOUNT) AS total_net_amount,
       sum(TAXAMOUNT) AS total_tax
FROM salesorderitems GROUP BY PRODUCTID
"""

SALES_BUSINESS_SQL = """
SELECT so.SALESORDERID, so.CREATEDBY, so.CREATEDAT, so.CHANGEDBY, so.CHANGEDAT, so.FISCVARIANT,
       so.FISCALYEARPERIOD, so.NOTEID, so.PARTNERID, so.SALESORG, so.CURRENCY AS ORDER_CURRENCY,
       so.GROSSAMOUNT AS ORDER_GROSSAMOUNT, so.NETAMOUNT AS ORDER_NETAMOUNT, so.TAXAMOUNT AS ORDER_TAXAMOUNT,
       so.LIFECYCLESTATUS, so.BILLINGSTATUS, so.DELIVERYSTATUS,
       si.SALESORDERITEM, si.PRODUCTID, si.CURRENCY AS ITEM_CURRENCY, si.GROSSAMOUNT AS ITEM_GROSSAMOUNT,
       si.NETAMOUNT AS ITEM_NETAMOUNT, si.TAXAMOUNT AS ITEM_TAXAMOUNT, si.ITEMATPSTATUS, si.OPITEMPOS,
       si.QUANTITY, si.QUANTITYUNIT, si.DELIVERYDATE,
       bp.PARTNERID AS BUSINESSPARTNER_ID, bp.PARTNERROLE, bp.EMAILADDRESS, bp.PHONENUMBER, bp.FAXNUMBER,
       bp.WEBADDRESS, bp.ADDRESSID, bp.COMPANYNAME, bp.LEGALFORM, bp.CREATEDBY AS BP_CREATEDBY,
       bp.CREATEDAT AS BP_CREATEDAT, bp.CHANGEDBY AS BP_CHANGEDBY, bp.CHANGEDAT AS BP_CHANGEDAT,
       bp.CURRENCY AS BUSINESSPARTNER_CURRENCY
FROM salesorders so JOIN salesorderitems si ON so.SALESORDERID = si.SALESORDERID
LEFT JOIN businesspartners bp ON so.PARTNERID = bp.PARTNERID
"""

REVERSE_COPY_PARTNERS_SQL = "SELECT * FROM businesspartners"
