"""Synthetic rows: linked customer-source tables and rows modelled on existing data.

Generators are ``spark.range(n)`` jobs: every value is a hash draw from the
row id (``functions.draws``), so output is identical under any partitioning
and across task retries.  A child row picks its parent uniformly, with
replacement, from the distinct non-null parent keys: the parents are numbered
0..P-1 by a distributed sort (``dense_index``) and joined on a drawn number,
so no id list is collected on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.draws import draw_cents, draw_index, draw_int, pick, uuid_text
from rowsmith.operators.skew import dense_index_with_count

DEFAULT_AS_OF = dt.date(2026, 6, 30)

# Small vocabularies the generators draw from (constants of our own).
FIRST_NAMES = ["Ana", "Ben", "Chloe", "Dmitri", "Elif", "Farah", "Goran", "Hana", "Ines", "Jonas", "Kofi",
               "Lena", "Mateo", "Nia", "Omar", "Priya", "Quinn", "Rosa", "Sven", "Tariq", "Uma", "Vera"]
LAST_NAMES = ["Alvarez", "Becker", "Chen", "Dubois", "Eriksen", "Fischer", "Garcia", "Haddad", "Ito", "Jensen",
              "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Petrov", "Rossi", "Silva", "Tanaka", "Weber"]
STREET_NAMES = ["Maple", "Oak", "Cedar", "Pine", "Elm", "Willow", "Birch", "Lake", "Hill", "River", "Park",
                "Sunset", "Harbor", "Meadow", "Forest", "Church", "Mill", "Station", "Bridge", "Garden"]
STREET_SUFFIXES = ["Street", "Avenue", "Road", "Lane", "Drive", "Court", "Way", "Place"]
CITIES = ["Springfield", "Riverton", "Fairview", "Lakeside", "Greenville", "Madison", "Franklin", "Clinton",
          "Georgetown", "Salem", "Bristol", "Ashland", "Milton", "Dover", "Oxford", "Newport"]
# United States postal abbreviations of the 50 states.
US_STATES = ["AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS",
             "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY",
             "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV",
             "WI", "WY"]
COUNTRY = "United States"
CUSTOMER_STATUSES = ["Active", "Inactive", "Pending"]
ORDER_STATUSES = ["Placed", "Shipped", "Delivered", "Cancelled"]
PAYMENT_METHODS = ["Credit Card", "PayPal", "Bank Transfer"]
ISSUE_TYPES = ["Technical", "Billing", "Other"]
RESOLUTION_STATUSES = ["Open", "Closed", "Pending"]
PRODUCT_WORDS = ["lamp", "chair", "kettle", "router", "blender", "backpack", "camera", "desk", "mug", "tent",
                 "scooter", "drill", "pillow", "speaker", "printer", "toaster", "headset", "stroller"]
SENTENCE_WORDS = ["order", "payment", "account", "device", "screen", "invoice", "delivery", "refund", "login",
                  "password", "update", "error", "charge", "package", "support", "reset", "delay", "issue"]


class NoParentsError(RuntimeError):
    """A child table was requested but the parent table has no usable keys."""


def indexed_parents(parents: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-null parent keys numbered 0..P-1 in key order, and P."""
    keys = parents.where(F.col(key).isNotNull()).select(F.col(key).alias("_parent")).distinct()
    indexed, count = dense_index_with_count(keys, ["_parent"], "_pidx")
    if count == 0:
        raise NoParentsError(f"no non-null {key} values to draw parents from")
    return indexed, count


def child_rows(spark: SparkSession, n: int, seed: int, table: str, parents: DataFrame, parent_key: str,
               parent_col: str) -> DataFrame:
    """``n`` row ids, each with a parent key drawn uniformly with replacement."""
    indexed, count = indexed_parents(parents, parent_key)
    ids = spark.range(n).withColumn("_pidx", draw_index(seed, table, "parent", F.col("id"), count))
    return ids.join(indexed, "_pidx").select("id", F.col("_parent").alias(parent_col))


def date_within(seed: int, table: str, column: str, row_id: Column, as_of: dt.date, months: int) -> Column:
    """A date in [as_of - months, as_of], inclusive, uniformly."""
    end = F.lit(as_of)
    start = F.add_months(end, -months)
    span = F.datediff(end, start) + 1
    return F.date_sub(end, draw_index(seed, table, column, row_id, span).cast("int"))


def sentence(seed: int, table: str, row_id: Column, min_words: int = 4, max_words: int = 12) -> Column:
    """A capitalised sentence of drawn words ending in '.'."""
    words = F.array(*[F.lit(w) for w in SENTENCE_WORDS])
    n_words = draw_int(seed, table, "sentence_len", row_id, min_words, max_words)
    picked = F.transform(F.sequence(F.lit(1), n_words),
                         lambda k: F.element_at(words, (F.pmod(F.xxhash64(F.lit(seed), F.lit(table), row_id, k),
                                                               F.lit(len(SENTENCE_WORDS))) + 1).cast("int")))
    text = F.array_join(picked, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 100_000), F.lit("."))


def generate_addresses(spark: SparkSession, customers: DataFrame, n: int, seed: int) -> DataFrame:
    t = "customer_addresses"
    rows = child_rows(spark, n, seed, t, customers, "CustomerID", "CustomerID")
    i = F.col("id")
    street = F.concat_ws(" ", draw_int(seed, t, "house", i, 1, 9999).cast("string"),
                         pick(seed, t, "street", i, STREET_NAMES), pick(seed, t, "suffix", i, STREET_SUFFIXES))
    return rows.select(uuid_text(seed, t, i).alias("AddressID"), "CustomerID", street.alias("Street"),
                       pick(seed, t, "city", i, CITIES).alias("City"), pick(seed, t, "state", i, US_STATES).alias("State"),
                       F.lpad(draw_int(seed, t, "zip", i, 501, 99950).cast("string"), 5, "0").alias("PostalCode"),
                       F.lit(COUNTRY).alias("Country"))


def generate_orders(spark: SparkSession, customers: DataFrame, n: int, seed: int,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = "customer_orders"
    rows = child_rows(spark, n, seed, t, customers, "CustomerID", "CustomerID")
    i = F.col("id")
    return rows.select(uuid_text(seed, t, i).alias("OrderID"), "CustomerID",
                       date_within(seed, t, "date", i, as_of, 12).alias("OrderDate"),
                       pick(seed, t, "status", i, ORDER_STATUSES).alias("OrderStatus"),
                       draw_cents(seed, t, "total", i, 10, 1000).alias("TotalAmount"))


def generate_payments(spark: SparkSession, orders: DataFrame, n: int, seed: int,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = "customer_payments"
    rows = child_rows(spark, n, seed, t, orders, "OrderID", "OrderID")
    i = F.col("id")
    return rows.select(uuid_text(seed, t, i).alias("PaymentID"), "OrderID",
                       date_within(seed, t, "date", i, as_of, 6).alias("PaymentDate"),
                       draw_cents(seed, t, "amount", i, 10, 1000).alias("PaymentAmount"),
                       pick(seed, t, "method", i, PAYMENT_METHODS).alias("PaymentMethod"))


def generate_tickets(spark: SparkSession, customers: DataFrame, n: int, seed: int,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = "customer_support_tickets"
    rows = child_rows(spark, n, seed, t, customers, "CustomerID", "CustomerID")
    i = F.col("id")
    return rows.select(uuid_text(seed, t, i).alias("TicketID"), "CustomerID",
                       pick(seed, t, "issue", i, ISSUE_TYPES).alias("IssueType"),
                       sentence(seed, t, i).alias("Description"),
                       date_within(seed, t, "date", i, as_of, 6).alias("TicketDate"),
                       pick(seed, t, "status", i, RESOLUTION_STATUSES).alias("ResolutionStatus"))


def generate_order_items(spark: SparkSession, orders: DataFrame, n: int, seed: int) -> DataFrame:
    t = "order_items"
    rows = child_rows(spark, n, seed, t, orders, "OrderID", "OrderID")
    i = F.col("id")
    return rows.select(uuid_text(seed, t, i).alias("OrderItemID"), "OrderID",
                       pick(seed, t, "product", i, PRODUCT_WORDS).alias("ProductName"),
                       draw_int(seed, t, "qty", i, 1, 10).alias("Quantity"),
                       draw_cents(seed, t, "price", i, 10, 200).alias("PricePerItem"))


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = "customers"
    i = F.col("id")
    first = pick(seed, t, "first", i, FIRST_NAMES)
    last = pick(seed, t, "last", i, LAST_NAMES)
    return spark.range(n).select(
        uuid_text(seed, t, i).alias("CustomerID"), first.alias("FirstName"), last.alias("LastName"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("."), i.cast("string"), F.lit("@example.test"))).alias("Email"),
        F.concat(F.lit("555-"), F.lpad(draw_int(seed, t, "phone", i, 0, 9999999).cast("string"), 7, "0"),
                 F.lit("x"), draw_int(seed, t, "ext", i, 100, 999).cast("string")).alias("PhoneNumber"),
        date_within(seed, t, "joined", i, as_of, 24).alias("JoinDate"),
        pick(seed, t, "status", i, CUSTOMER_STATUSES).alias("Status"),
        draw_int(seed, t, "points", i, 0, 5000).alias("LoyaltyPoints"))


def resample_columns(ids: DataFrame, source: DataFrame, columns: list[str], seed: int, table: str) -> DataFrame:
    """Add ``columns`` to ``ids`` (which has an ``id`` column), each copied from an independently drawn source row.

    Each column keeps the source's distribution, nulls and odd values
    included.  The source is numbered once by a distributed sort.  Each column
    joins only its own values by a drawn row number, so no row carries columns it
    doesn't keep, and a source under the broadcast threshold costs no shuffle.
    """
    indexed, size = dense_index_with_count(source.select(*columns),
                                           [F.col(f"`{c}`").asc_nulls_first() for c in columns], "_ridx",
                                           split_ties=True)
    if size == 0:
        raise NoParentsError(f"{table} has no rows to learn from")
    types = dict(source.dtypes)
    for c in sorted(columns, key=lambda c: types[c] == "string"):  # texts come last, so that few joins move them
        ids = ids.withColumn("_ridx", draw_index(seed, table, c, F.col("id"), size)).join(indexed.select("_ridx", f"`{c}`"), "_ridx").drop("_ridx")
    return ids


def resample_like(spark: SparkSession, source: DataFrame, n: int, seed: int, key: str, table: str) -> DataFrame:
    """``n`` new rows whose non-key columns each copy an independently drawn source row's value.

    The key is a fresh UUID text.
    """
    cols = [c for c in source.columns if c != key]
    rows = resample_columns(spark.range(n), source, cols, seed, table)
    return rows.withColumn(key, uuid_text(seed, table, F.col("id"))).select(*source.columns)  # keys are made last, so no join moves them


def repeat_rows(df: DataFrame, share: float, seed: int, table: str) -> DataFrame:
    """Duplicate each row with probability ``share`` (a hash draw on ``id``), as exact repeats."""
    per_million = int(round(share * 1_000_000))
    copies = F.when(draw_index(seed, table, "repeat", F.col("id"), 1_000_000) < per_million,
                    F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return df.withColumn("_copy", F.explode(copies)).drop("_copy")


def fan_out_profile(parents: DataFrame, parent_key: str, children: DataFrame, child_ref: str) -> DataFrame:
    """Children per distinct parent key (zeros included): columns ``_k`` (the key) and ``fan_out``."""
    keys = parents.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_k")).distinct()
    counts = (children.where(F.col(child_ref).isNotNull()).groupBy(F.col(child_ref).alias("_k"))
              .agg(F.count(F.lit(1)).alias("fan_out")))
    return keys.join(counts, "_k", "left").select("_k", F.coalesce("fan_out", F.lit(0)).alias("fan_out"))


def row_hashes(df: DataFrame) -> list[Column]:
    """128 bits that tell a row from all others, nulls included, and are far shorter than most rows."""
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


def link_stats(parents: DataFrame, parent_key: str, children: DataFrame, child_ref: str) -> dict:
    """Rows, null references, orphan rows and the exact-repeat share of a child table."""
    keys = parents.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_k")).distinct() \
        .withColumn("_hit", F.lit(True))
    refs = children.groupBy(F.col(child_ref).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    row = refs.join(keys, "_k", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("n"))),
                   F.lit(0)).alias("orphans")).first()
    distinct_rows = children.select(*row_hashes(children)).distinct().count()
    rows = int(row["rows"])
    return {"rows": rows, "nulls": int(row["nulls"]), "orphans": int(row["orphans"]),
            "repeat_share": (rows - distinct_rows) / rows if rows else 0.0}


def numbered_children(parents: DataFrame, block: int = 1000) -> DataFrame:
    """(_parent, _ord): ``fan_out`` rows per parent, numbered from 1.

    Counts become rows in two steps: blocks of numbers first, which are dealt over all tasks, and then the
    numbers of each block, so no task makes all children of a parent that has very many.
    """
    first = F.col("_block") * block
    blocks = parents.where("fan_out > 0").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("fan_out") - 1) / block))))
    return blocks.repartition("_parent", "_block").select(
        "_parent", F.explode(F.sequence(first + 1, F.least(first + block, F.col("fan_out")))).alias("_ord"))


def grow_children(spark: SparkSession, new_parents: DataFrame, parent_key: str, source_parents: DataFrame,
                  source_children: DataFrame, child_key: str, child_ref: str, scale: float, seed: int,
                  table: str, stats: dict | None = None) -> DataFrame:
    """Child rows for ``new_parents`` following the source's fan-out, orphan, null and repeat rates.

    Each new parent draws its number of children from the source's
    children-per-parent distribution (so heavy parents stay heavy); orphan
    and null references are added at the source's rates times ``scale``.
    """
    stats = stats or link_stats(source_parents, parent_key, source_children, child_ref)
    # Parent keys are distinct, so (fan_out, key) is a total order and long runs of equal counts still split.
    fan, n_fan = dense_index_with_count(fan_out_profile(source_parents, parent_key, source_children, child_ref),
                                        [F.col("fan_out"), F.col("_k")], "_fidx")
    fan = fan.drop("_k")
    if n_fan == 0:
        raise NoParentsError(f"{table}: no parent keys to learn fan-out from")
    drawn = (new_parents.select(F.col(parent_key).alias("_parent"))
             .withColumn("_fidx", draw_index(seed, table, "fan_out", F.col("_parent"), n_fan))
             .join(fan, "_fidx"))
    drawn = (numbered_children(drawn)
             .select(F.col("_parent").alias(child_ref),
                     F.concat_ws(":", F.col("_parent"), F.col("_ord").cast("string")).alias("id")))
    n_orphans, n_nulls = int(round(stats["orphans"] * scale)), int(round(stats["nulls"] * scale))
    extra = spark.range(n_orphans + n_nulls).select(
        F.when(F.col("id") < n_orphans, uuid_text(seed, table + ":orphan", F.col("id"))).alias(child_ref),
        F.concat(F.lit("extra:"), F.col("id").cast("string")).alias("id"))
    cols = [c for c in source_children.columns if c not in (child_key, child_ref)]
    rows = resample_columns(drawn.unionByName(extra), source_children, cols, seed, table).withColumn(child_key, uuid_text(seed, table, F.col("id")))
    return repeat_rows(rows, stats["repeat_share"], seed, table).select(*source_children.columns)


#: Parent links of the customer-source tables: child -> (its key, reference column, parent, parent key).
SOURCE_LINKS = {
    "customer_addresses": ("AddressID", "CustomerID", "customers", "CustomerID"),
    "customer_orders": ("OrderID", "CustomerID", "customers", "CustomerID"),
    "customer_support_tickets": ("TicketID", "CustomerID", "customers", "CustomerID"),
    "customer_payments": ("PaymentID", "OrderID", "customer_orders", "OrderID"),
    "order_items": ("OrderItemID", "OrderID", "customer_orders", "OrderID"),
}


def synthesize_linked(spark: SparkSession, sources: dict[str, DataFrame], scale: float, seed: int,
                      write, source_stats: dict | None = None) -> dict[str, DataFrame]:
    """A linked customer-source set ``scale`` times the size of ``sources``.

    Customers are resampled column by column with the source's repeat share;
    every child table follows its parent's new keys by the learned fan-out.
    Each generated table is handed to ``write(name, frame)`` and read back
    from what it returns, so children link to the materialised parents.
    The learned per-table statistics are stored in ``source_stats`` when given.
    """
    learned = source_stats if source_stats is not None else {}
    customers = sources["customers"]
    learned["customers"] = link_stats(customers, "CustomerID", customers, "CustomerID")
    n = int(round(learned["customers"]["rows"] * scale))
    share = learned["customers"]["repeat_share"]
    made = {"customers": write("customers", repeat_rows(
        resample_like(spark, customers, n, seed, "CustomerID", "customers").withColumn("id", F.col("CustomerID")),
        share, seed, "customers").drop("id"))}
    for child in ("customer_addresses", "customer_orders", "customer_support_tickets", "customer_payments",
                  "order_items"):
        key, ref, parent, parent_key = SOURCE_LINKS[child]
        new_parents = made[parent].select(parent_key).where(F.col(parent_key).isNotNull()).distinct()
        learned[child] = link_stats(sources[parent], parent_key, sources[child], ref)
        frame = grow_children(spark, new_parents, parent_key, sources[parent], sources[child], key, ref,
                              scale, seed, child, learned[child])
        made[child] = write(child, frame)
    return made


def like_sample(spark: SparkSession, sample_rows: list, schema, n: int, seed: int, key: str, table: str) -> DataFrame:
    """``n`` rows whose non-key columns each take a value from one of a few sample rows.

    ``sample_rows`` is a short, already-collected preview (a handful of rows);
    its values become literals of the plan.
    """
    if not sample_rows:
        raise NoParentsError("no sample rows to model new rows on")
    k = len(sample_rows)
    i = F.col("id")
    exprs = [uuid_text(seed, table, i).alias(key)]
    for f in schema.fields:
        if f.name == key:
            continue
        options = F.array(*[F.lit(r[f.name]).cast(f.dataType) for r in sample_rows])
        exprs.append(F.element_at(options, (draw_index(seed, table, f.name, i, k) + 1).cast("int")).alias(f.name))
    out = spark.range(n).select(*exprs)
    return out.select(*[f.name for f in schema.fields])
