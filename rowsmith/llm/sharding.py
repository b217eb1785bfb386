"""Deal documents into shards in a reproducible random order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.llm.feistel import permute_number
from rowsmith.sources.tables import read_table

#: Rows are numbered in hash buckets: at least BUCKETS, and more where a bucket would exceed BUCKET_ROWS on average.
BUCKETS, BUCKET_ROWS = 4096, 100_000


def shard_rows(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard`` (0 to shards-1) and ``slot`` in it.

    Rows get global numbers: their place within a hash bucket plus the rows of earlier buckets.  The
    number of buckets follows the row count, so a bucket fits a task at any size.  A
    keyed permutation of these numbers is the shuffled order; its remainder by ``shards`` is the
    shard and its quotient the slot.  So shard sizes differ by one row at most, slots have no gaps,
    and anyone who knows a row's number, the seed and the row count can compute its place.  The same
    rows get the same places however they are partitioned; equal rows share their places in any order.

    Uses doc_id and text; nulls count as values of their own.  Columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    buckets = max(BUCKETS, docs.count() // BUCKET_ROWS)
    text_hash = F.xxhash64("text")
    rows = docs.select(F.struct("*").alias("row"), text_hash.alias("text_hash"),
                       F.pmod(F.xxhash64("doc_id", text_hash), F.lit(buckets)).alias("bucket"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy()).alias("total"))  # one row per bucket
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("row.doc_id", "text_hash"))
    numbered = rows.withColumn("place", place - 1).join(starts, "bucket")  # rows lie sorted by bucket already
    mixed = numbered.withColumn("mixed", permute_number(F.col("start") + F.col("place"), F.col("total"), F.lit(seed)))
    return mixed.select("row.*", (F.col("mixed") % shards).cast("int").alias("shard"),
                        F.floor(F.col("mixed") / shards).alias("slot"))


def document_shards(spark, folder: str) -> DataFrame:
    """Sixteen shards with equal numbers of documents: each document's size, checksum, shard and slot."""
    text = F.coalesce("text", F.lit(""))
    return shard_rows(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
