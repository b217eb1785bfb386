"""Table-level data reports: dropouts, orphans, repeats, hot keys, quantiles, profiles.

Each report first collapses a table to one row per key value with its row
count (a map-side combined aggregate), so hot keys shrink to one row before
any join or shuffle, and joins then run between those compact key tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row per key value (null included) with its row count ``n``."""
    return df.groupBy(F.col(f"`{key}`").alias("k")).agg(F.count(F.lit(1)).alias("n"))


def dropout_counts(extracts) -> DataFrame:
    """Rows per input that contribute to no output row of an inner equi-join extract.

    ``extracts`` is a list of (extract name, [(table name, frame, key column), ...]);
    all inputs of one extract join on equal keys, so a row contributes only
    when its key occurs (non-null) in every input.
    """
    rows = []
    for extract, inputs in extracts:
        counts = [(name, key_counts(df, key)) for name, df, key in inputs]
        common = reduce(lambda a, b: a.join(b, "k", "left_semi"),
                        [kc.where(F.col("k").isNotNull()).select("k") for _, kc in counts])
        hits = common.withColumn("_hit", F.lit(True))
        for name, kc in counts:
            stats = kc.join(hits, "k", "left").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).alias("dropped"))
            rows.append(stats.select(F.lit(extract).alias("extract"), F.lit(name).alias("table_name"),
                                     F.col("rows").cast("bigint").alias("rows"),
                                     F.col("dropped").cast("bigint").alias("dropped_rows")))
    return union_all(rows)


def unpaid(orders: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """Rows of ``orders`` whose key occurs in no ``payments`` row; null keys never match."""
    paid = payments.where(F.col(key).isNotNull()).select(key).distinct()
    return orders.join(paid, key, "left_anti").select(*orders.columns)


def orphan_keys(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                parent_table: str, parent_key: str) -> DataFrame:
    """One row: null and dangling references from ``child.column`` to ``parent.parent_key``."""
    kc = key_counts(child, column)
    parents = (parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("k")).distinct()
               .withColumn("_hit", F.lit(True)))
    dangling = F.col("k").isNotNull() & F.col("_hit").isNull()
    stats = kc.join(parents, "k", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(dangling).alias("orphan_keys"))
    return stats.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                        F.lit(parent_table).alias("parent_table"),
                        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_refs", "orphan_rows", "orphan_keys")])


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal), repeated rows, key values and repeated keys."""
    first = df.columns[0]
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    row_stats = per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                            F.lit(None).cast("bigint").alias("key_values"),
                            F.lit(None).cast("bigint").alias("repeated_keys"))
    # Key counts come from the row groups, so the table is scanned once.
    kc = per_row.groupBy(F.col(f"`{first}`").alias("k")).agg(F.sum("n").alias("n")).where(F.col("k").isNotNull())
    key_stats = kc.agg(F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("distinct_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("key_values"),
                       F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"))
    both = row_stats.unionByName(key_stats).agg(*[F.max(c).alias(c) for c in
                                                  ("rows", "distinct_rows", "key_values", "repeated_keys")])
    return both.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                       (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                       "key_values", "repeated_keys")


def top_values(df: DataFrame, table_name: str, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values of a column, ties by value (code-point order).

    The sort + limit plans as a per-partition top-k followed by one small
    merge, so no single task sees every distinct value.  The table total
    rides along as one extra row, so the final windows see at most k + 1 rows.
    """
    from pyspark.sql import Window
    kc = key_counts(df, column)
    top = (kc.where(F.col("k").isNotNull()).orderBy(F.col("n").desc(), F.col("k").asc()).limit(k)
           .select("k", "n", F.lit(None).cast("bigint").alias("total")))
    total = kc.agg(F.sum("n").alias("total")).select(F.lit(None).cast(kc.schema["k"].dataType).alias("k"),
                                                      F.lit(None).cast("bigint").alias("n"), "total")
    both = top.unionByName(total)
    # At most k + 1 rows reach these windows, so one partition is fine.
    everything = Window.partitionBy(F.lit(1))
    ranked = (both.withColumn("total", F.max("total").over(everything)).where(F.col("n").isNotNull())
              .withColumn("rank", F.row_number().over(everything.orderBy(F.col("n").desc(), F.col("k").asc()))))
    return ranked.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("rank").cast("int").alias("rank"),
        F.col("k").cast("string").alias("value"), F.col("n").cast("bigint").alias("rows"),
        (F.col("n") / F.col("total")).cast("double").alias("share"))


def top_values_by_column(df: DataFrame, table_name: str, columns: list[str], k: int = 5) -> DataFrame:
    """``top_values`` for several columns of one table in a single scan.

    The columns are stacked as (column_name, value) pairs and counted in one
    aggregate.  The per-column ranking filter ``rank <= k`` lets Spark keep
    only k rows per column in each partition before the window's shuffle, so
    no task sees all distinct values of a column.
    """
    from pyspark.sql import Window
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("k"))
                                for c in columns]))
    kc = (df.select(pairs.alias("p")).select("p.*")
          .groupBy("column_name", "k").agg(F.count(F.lit(1)).alias("n")))
    totals = kc.groupBy("column_name").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("k").asc())
    top = kc.where(F.col("k").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "column_name").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("rank").cast("int").alias("rank"),
        F.col("k").alias("value"), F.col("n").cast("bigint").alias("rows"),
        (F.col("n") / F.col("total")).cast("double").alias("share"))


def _sketchable(c: Column, data_type: T.DataType) -> Column:
    """HLL sketches take integers, strings and binaries; other values go in as their exact text."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(data_type, (T.ShortType, T.ByteType)):
        return c.cast("int")
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str, approx_lg_k: int | None = None) -> DataFrame:
    """Per column: position, Spark SQL type, table rows and non-null values; one scan.

    With ``approx_lg_k`` it also estimates distinct non-null values with a
    HyperLogLog sketch of 2^lg_k buckets (relative standard error about
    1.04 / sqrt(2^lg_k), exact for small counts).  Sketches merge across
    partitions, so each column costs one small object per task.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}"))
        if approx_lg_k is not None:
            value = _sketchable(F.col(f"`{f.name}`"), f.dataType)
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, approx_lg_k)).alias(f"_ad{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        parts = [F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").cast("bigint").alias("rows"), F.col(f"_nn{i}").cast("bigint").alias("non_null")]
        if approx_lg_k is not None:
            parts.append(F.col(f"_ad{i}").cast("bigint").alias("approx_distinct"))
        entries.append(F.struct(*parts))
    return one.select(F.inline(F.array(*entries)))


def money_quantiles(df: DataFrame, table_name: str, column: str, accuracy: int = 10_000) -> DataFrame:
    """n, p50, p90, p99 of a money column; rank error at most n / accuracy."""
    c = F.col(f"`{column}`")
    q = F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy)
    out = df.agg(F.count(c).alias("n"), q.alias("q"))
    return out.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col("n").cast("bigint").alias("n"),
                      *[F.col("q")[i].cast(T.DecimalType(14, 2)).alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def copy_differences(source: DataFrame, copied: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between a table and its copy: (key, source_rows, copy_rows, changed_columns).

    Rows of one key are alike on each side, so counts and one row per side decide.  Both tables meet in one
    aggregate, which shrinks repeated keys before the shuffle.  ``changed_columns`` follows the table's order
    and is empty for a key that one side lacks.
    """
    columns = [c for c in source.columns if c != key]
    sides = [side.select(key, F.struct(*columns).alias("row"), F.lit(copy).alias("copy")) for side, copy in ((source, False), (copied, True))]
    in_copy = F.col("copy")
    both = sides[0].unionByName(sides[1]).groupBy(key).agg(
        F.count_if(~in_copy).alias("source_rows"), F.count_if(in_copy).alias("copy_rows"),
        F.first(F.when(~in_copy, F.col("row")), ignorenulls=True).alias("a"),
        F.first(F.when(in_copy, F.col("row")), ignorenulls=True).alias("b"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), F.lit(c)) for c in columns]))
    present = (F.col("source_rows") > 0) & (F.col("copy_rows") > 0)
    return both.select(key, "source_rows", "copy_rows", F.when(present, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where(
        (F.col("source_rows") != F.col("copy_rows")) | (F.size("changed_columns") > 0))
