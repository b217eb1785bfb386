"""Joins and indexes that stay balanced when one key holds a large share of rows.

``skew_join`` finds the hot keys of one side (at most ``max_hot`` of them, so
the list is small enough to broadcast by construction), spreads that side's
hot rows over buckets by a hash of the row, as many as the key's rows need, and
replicates the other side's matching rows once per bucket.  Cold keys join as usual.  The
salt is a hash, not a random draw, so a retried task rebuilds the same rows.

``dense_index`` numbers rows 0..n-1 in a total order without moving all rows
into one partition: a range-partitioned sort, per-partition counts (one row
per partition) and an offset per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import checkpoint

#: Partitions of a join by its output; more buckets than that share them.
MOST_TASKS = 10_000


def hot_keys(df: DataFrame, key: str, rows_per_task: int = 10_000, max_hot: int = 1000) -> dict[int, list]:
    """The keys with more than ``rows_per_task`` rows, by the number of buckets their rows are split into.

    That number is a power of two, so keys fall into few classes.  Only the
    ``max_hot`` most frequent keys count, which bounds the list for the driver
    and every task; each key beyond them holds less than 1/``max_hot`` of the rows.
    """
    return hot_counts(df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")), rows_per_task, max_hot)


def hot_counts(counts: DataFrame, rows_per_task: int = 10_000, max_hot: int = 1000) -> dict[int, list]:
    """``hot_keys`` from known counts: a frame of key and n, its rows."""
    hot: dict[int, list] = {}
    for row in counts.where(F.col("n") > rows_per_task).orderBy(F.desc("n")).limit(max_hot).collect():
        hot.setdefault(1 << ((row["n"] - 1) // rows_per_task).bit_length(), []).append(row["key"])
    return hot


def skew_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, rows_per_task: int = 10_000,
              hot: dict[int, list] | None = None) -> DataFrame:
    """Inner join ``left.left_key == right.right_key`` with hot right keys split into buckets.

    Rows of ``right`` under a hot key are bucketed by a hash of the whole
    row; the ``left`` rows of that key are copied into every bucket, so pass
    the side with fewer rows per key as ``left``.  Pass ``hot`` to reuse the
    ``hot_keys`` of one ``right`` in several joins.  Without hot keys this is
    a plain equi-join.
    """

    hot = hot_keys(right, right_key, rows_per_task) if hot is None else hot
    if not hot:
        return left.join(right, left[left_key] == right[right_key], "inner")

    def buckets(key: str) -> Column:
        number = F.lit(1)
        for n, keys in hot.items():
            number = F.when(F.col(key).isin(keys), n).otherwise(number)
        return number

    r = right.withColumn("_salt", F.pmod(F.xxhash64(*right.columns), buckets(right_key)).cast("int"))
    lft = left.withColumn("_salt", F.explode(F.sequence(F.lit(0), buckets(left_key) - 1)))
    return lft.join(r, (lft[left_key] == r[right_key]) & (lft["_salt"] == r["_salt"]), "inner").drop("_salt")


def many_to_many_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Inner join ``left.left_key == right.right_key`` where both sides repeat their keys, so that it makes far more rows than it reads.

    Tasks are dealt out by the rows that come out, not by those that go in: each key's ``right`` rows are
    split into buckets that make about ``rows_per_task`` rows each, and its ``left`` rows are copied into every bucket.
    """
    count = F.count(F.lit(1))
    sizes = checkpoint(left.groupBy(F.col(left_key).alias("_key")).agg(count.alias("_l")).join(
        right.groupBy(F.col(right_key).alias("_key")).agg(count.alias("_r")), "_key").select(
        "_key", (F.col("_l") * F.col("_r")).alias("_rows"), F.least("_r", F.ceil(F.col("_l") * F.col("_r") / rows_per_task)).alias("_buckets")))
    buckets, rows = sizes.agg(F.sum("_buckets"), F.sum("_rows")).first()
    tasks = min(MOST_TASKS, buckets or 1, 8 + 2 * (rows or 0) // rows_per_task)  # keys with few rows share tasks
    buckets = sizes.select("_key", "_buckets")
    r = right.join(buckets, F.col(right_key) == F.col("_key")).withColumn("_salt", F.pmod(F.xxhash64(*right.columns), "_buckets")).drop("_key", "_buckets")
    lft = left.join(buckets, F.col(left_key) == F.col("_key")).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1))).drop("_key", "_buckets")
    lft, r = lft.repartition(tasks, left_key, "_salt"), r.repartition(tasks, right_key, "_salt")
    return lft.join(r, (lft[left_key] == r[right_key]) & (lft["_salt"] == r["_salt"]), "inner").drop("_salt")


def dense_index_with_count(df: DataFrame, order_cols: list, name: str = "idx",
                           split_ties: bool = False) -> tuple[DataFrame, int]:
    """Add ``name`` = 0..n-1 following ``order_cols`` (a total order, or ties of equal rows); also return n.

    A range-partitioned sort cannot split a long run of equal sort keys, so
    with ``split_ties`` each row gets a tiebreak from its position in the
    input; use it only when tied rows are identical, so which copy gets
    which number does not change the result.  The sorted rows are
    checkpointed so every use sees one partitioning (the work folder comes
    from the session's checkpoint dir).  Per-partition row counts, one small
    row per partition, give each partition's offset and the total.
    """
    spark = df.sparkSession
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        order_cols = [*order_cols, F.col("_tie")]
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    if split_ties:
        ordered = ordered.drop("_tie")
    ordered = checkpoint(ordered.withColumn("_part", F.shiftright(F.col("_mid"), 33)))
    counts = sorted((r["_part"], r["_cnt"]) for r in
                    ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt")).collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets, "_part bigint, _off bigint")
    indexed = (ordered.join(F.broadcast(offset_df), "_part")
               .withColumn(name, F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
               .drop("_mid", "_part", "_off"))
    return indexed, total


def dense_index(df: DataFrame, order_cols: list, name: str = "idx", split_ties: bool = False) -> DataFrame:
    """``dense_index_with_count`` without the count."""
    return dense_index_with_count(df, order_cols, name, split_ties)[0]
