"""Repeat or thin out documents so that sources reach their target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from rowsmith.session import work_root
from rowsmith.sources.tables import read_table

#: A Poisson variable of a larger mean is the sum of several, so that exp(-mean) stays above zero.
LARGEST_MEAN = 200.0
#: The table of the sources' rates goes to every task while it has at most so many bytes.
SENT_BYTES = 8 << 20


def uniform(*key: Column) -> Column:
    """A number in [0, 1) fixed by the key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def poisson(mean: Column, *key: Column) -> Column:
    """A Poisson count of the given mean, found by inverting its distribution at a hash of the key."""
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    each = mean / parts

    def count(part: Column) -> Column:
        u = uniform(*key, part)
        start = F.struct(F.lit(0).alias("n"), F.exp(-each).alias("p"), F.exp(-each).alias("below"))
        most = F.ceil(each + 12 * F.sqrt(each) + 30).cast("int")  # beyond, the chance is lost in rounding
        return F.aggregate(F.sequence(F.lit(1), most), start, lambda s, k: F.when(u < s["below"], s).otherwise(
            F.struct(k.alias("n"), (s["p"] * each / k).alias("p"), (s["below"] + s["p"] * each / k).alias("below"))))["n"]

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + count(part))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, volume: float = 1.0, seed: int = 7,
                numbered: bool = True) -> DataFrame:
    """Documents repeated at random so that each source's share of all text bytes meets its weight.

    ``weights`` names the sources' weights; sources it does not name are left out, and without it all
    sources weigh the same.  ``volume`` is the expected size of the result relative to the input.  A
    source's mean repetition rate is its target size over its size; each document's number of copies is
    a Poisson count of that mean, fixed by the seed, its id and its text.  Copies are dealt out in random
    order over all partitions.  This is the only time that documents are shuffled, unless there are so many
    sources that their rates exceed ``SENT_BYTES``; then documents are joined with them by source first.

    Returns the input's columns and, if ``numbered``, ``copy`` (from 1; an input column of that name is replaced).
    A null source is a source of its own.  Empty texts count one byte, long ones all of theirs.  Wholly repeated rows
    are drawn alike.  No documents give no rows.
    """
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("double")
    totals = docs.groupBy(F.col("source").alias("mixed_source")).agg(F.sum(size).alias("size"))
    if weights is None:
        totals = totals.withColumn("weight", F.lit(1.0))
    else:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        weight = F.try_element_at(known, F.col("mixed_source")).cast("double") if weights else F.lit(None).cast("double")
        totals = totals.withColumn("weight", weight).withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sums = totals.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    whole = F.broadcast(sums)  # one row
    rates = totals.join(whole, F.lit(True)).select("mixed_source", (
        volume * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).alias("mixed_rate"))
    work_root(docs.sparkSession)  # sets the shared checkpoint folder
    rates = rates.checkpoint()
    if (rates.agg(F.sum(F.octet_length(F.coalesce("mixed_source", F.lit(""))) + 32)).first()[0] or 0) <= SENT_BYTES:
        rates = F.broadcast(rates)
    rows = (docs.drop("copy") if numbered else docs).select(F.struct("*").alias("row"))
    rows = rows.join(rates, F.col("row.source").eqNullSafe(F.col("mixed_source")))
    name = (F.lit(seed), F.col("row.doc_id"), F.xxhash64("row.text"))
    copies = rows.withColumn("n", poisson(F.col("mixed_rate"), *name)).where("n > 0")
    copies = copies.select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    order = F.xxhash64(*name, F.col("copy"))
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", *["copy"] * numbered)


def evenly_mixed_documents(spark, folder: str) -> DataFrame:
    """As much text as all documents hold, with every source at the same weight."""
    return mix_sources(read_table(spark, folder, "documents"))
