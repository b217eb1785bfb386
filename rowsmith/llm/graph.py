"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.session import work_root


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node and root (the smallest node of the component).

    ``links`` has two columns of whole numbers; direction, repeats and links to oneself don't matter.
    Every round hangs each node's neighbours on the smallest one, first the larger neighbours, then the
    smaller ones, until all components are stars.  Rounds grow with the logarithm of the longest path.
    """
    work_root(links.sparkSession)  # sets the shared checkpoint folder
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
        before, tasks = state, 8 + state[0] // 50_000
        edges = edges.coalesce(tasks)
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        hung = hung.withColumn("least", F.min("low").over(Window.partitionBy("high")))  # a node's lower neighbours are few by now
        edges = hung.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select(
            "e.*").where("high != low").distinct().coalesce(tasks).checkpoint()
