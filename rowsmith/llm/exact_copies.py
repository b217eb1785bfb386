"""Find texts that have been seen before, within a batch and in all earlier ones.

The digests of all kept texts are a table of their own, bucketed by digest and sorted within buckets.  A new batch
meets it in a sort-merge anti-join that leaves the table's side where it lies; only digests that aren't in it yet are
appended.  Texts themselves are read once and never shuffled.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from rowsmith.operators.skew import hot_counts, skew_join
from rowsmith.session import run_folder
from rowsmith.sources.tables import read_table

DIGEST = "text_sha256"


def bucket_count(spark: SparkSession, index: str) -> int:
    described = spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()
    return int(described["data_type"])


def add_texts(docs: DataFrame, index: str, path: str | None = None, buckets: int | None = None, rows_per_bucket: int = 4_000_000) -> DataFrame:
    """Add a batch of documents to the digest table ``index`` and say which of them stay.

    ``docs`` has doc_id and text; other columns are not read.  Returns one row per document: doc_id, keep_id (the id of
    the document that stays for this text), group_size (the batch's rows with this text), kept and text_sha256.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty.  Of equal texts in a batch the one with the
    largest doc_id stays, null ids last; if rows repeat the id too, exactly one of them stays.  A text that an earlier
    batch brought doesn't stay again: keep_id then names the earlier document.  An empty batch adds nothing.

    The catalog table is created by the first batch, in the folder ``path`` if given, with ``buckets`` or one bucket for
    each ``rows_per_bucket`` texts.  Batches are added one after another, not at the same time.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    folder = run_folder(spark, "exact_copies")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias(DIGEST)
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest, F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy(DIGEST).agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    new = texts
    if spark.catalog.tableExists(index):
        buckets = bucket_count(spark, index)
        new = texts.join(spark.table(index).hint("merge"), DIGEST, "left_anti")
    buckets = buckets or max(8, math.ceil(texts.count() / rows_per_bucket))
    writer = new.select(DIGEST, F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch")).repartition(buckets, DIGEST).write
    writer = writer.option("path", path) if path and not spark.catalog.tableExists(index) else writer
    writer.bucketBy(buckets, DIGEST).sortBy(DIGEST).mode("append").saveAsTable(index)
    found = texts.join(spark.table(index).hint("merge"), DIGEST).select(
        F.col(DIGEST).alias("digest"), "keep_id", "group_size", F.when(F.col("batch") == batch, F.col("last.row")).alias("kept_row"))
    hot = hot_counts(texts.select(F.col(DIGEST).alias("key"), F.col("group_size").alias("n")))
    return skew_join(found, rows, "digest", DIGEST, hot=hot).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), DIGEST)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, found by adding all of them to a new digest table."""
    return add_texts(read_table(spark, folder, "documents"), f"text_digests_{uuid.uuid4().hex}", path=f"{run_folder(spark, 'text_digests')}/index")
