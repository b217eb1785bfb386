"""In which order jobs can run so that each follows those that feed it.

Jobs that feed each other can't be ordered, so they form one group.  Groups then
have no cycles, and a group's wave is the length of the longest chain of groups
that ends in it.

Both are found on the graph itself, by numbers that assets pass on to their neighbours.
All pairs of jobs that feed each other would be far more than the graph has edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.lineage import distinct_edges, jobs
from rowsmith.operators.skew import dense_index
from rowsmith.session import checkpoint, run_folder

#: Steps along the edges between two looks at whether anything still changes.
HOPS = 4


def settled(state: DataFrame, step, total) -> DataFrame:
    """``state`` after as many steps as change it; ``total`` sums columns that steps only move one way.

    Each round is written and read again, as plans of checkpoints that build on each other take ever longer to optimise.
    """
    spark, folder = state.sparkSession, run_folder(state.sparkSession, "run_order")
    before, now, number = None, state.agg(total).first()[0], 0
    while now != before:
        for _ in range(HOPS):
            state = step(state)
        path, number = f"{folder}/{number}", number + 1
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        before, now = now, state.agg(total).first()[0]
    return state


def cycle_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, cycle): nodes that reach each other share the smallest number among them; any other has its own.

    ``nodes`` has the numbers of all nodes and ``edges`` (src, dst) leads from node to node.  Every node learns the
    smallest number that reaches it and the smallest that it reaches.  Where both are equal, the node lies on a cycle
    with that one.  Nodes of one cycle agree in both, so the others go on with only the edges between nodes that agree.
    """
    done, links = nodes.select("node", F.col("node").alias("cycle")), checkpoint(edges.where("src != dst"))
    found = []
    while not links.isEmpty():
        ahead, back = links.select(F.col("src").alias("node"), F.col("dst").alias("other"), F.lit(1).alias("way")), links.select("dst", "src", F.lit(-1))
        both = checkpoint(ahead.union(back).union(ahead.union(back).select("node", "node", F.lit(0)).distinct()))  # way 0: what a node knows, it keeps

        def pass_on(state: DataFrame, both: DataFrame = both) -> DataFrame:
            return state.join(both, "node").groupBy(F.col("other").alias("node")).agg(
                F.min(F.when(F.col("way") >= 0, F.col("above"))).alias("above"), F.min(F.when(F.col("way") <= 0, F.col("below"))).alias("below"))

        start = both.where("way = 0").select("node", F.col("node").alias("above"), F.col("node").alias("below"))
        known = settled(start, pass_on, F.sum(F.col("above") + F.col("below")))
        found.append(known.where("above = below").select("node", F.col("above").alias("cycle")))
        rest = known.where("above != below")
        src, dst = (rest.select(F.col("node").alias(end), "above", "below") for end in ("src", "dst"))
        links = checkpoint(links.join(src, "src").join(dst, ["dst", "above", "below"]).select("src", "dst"))
    for part in found:
        done = done.union(part)
    return checkpoint(done.groupBy("node").agg(F.min("cycle").alias("cycle")))


def run_waves(groups: DataFrame, feeds: DataFrame) -> DataFrame:
    """(cycle, wave): the most groups with jobs on any way that ends in a group, itself included.

    ``groups`` has cycle and own, 1 for a group with jobs and else 0.  ``feeds`` (before, cycle) has no cycles.
    """
    steps = checkpoint(feeds.join(groups, "cycle").select("before", "cycle", F.col("own").alias("more")).union(groups.select("cycle", "cycle", F.lit(0))))

    def move(waves: DataFrame) -> DataFrame:
        return waves.withColumnRenamed("cycle", "before").join(steps, "before").groupBy("cycle").agg(F.max(F.col("wave") + F.col("more")).alias("wave"))

    return settled(groups.select("cycle", F.col("own").alias("wave")), move, F.sum("wave"))


def run_order(assets: DataFrame, edges: DataFrame) -> DataFrame:
    """Every job's group, the number of jobs in it, and its wave."""
    job_ids = jobs(assets).where("asset_id is not null").select("asset_id").distinct()
    pairs = distinct_edges(edges.where("src_asset_id is not null and dst_asset_id is not null"))
    ids = pairs.select(F.col("src_asset_id").alias("asset_id")).union(pairs.select("dst_asset_id")).union(job_ids).distinct()
    numbers = checkpoint(dense_index(ids, [F.xxhash64("asset_id"), F.col("asset_id")], "node"))  # in no order that edges could follow
    src, dst = (numbers.select(F.col("asset_id").alias(f"{end}_asset_id"), F.col("node").alias(end)) for end in ("src", "dst"))
    numbered = checkpoint(pairs.join(src, "src_asset_id").join(dst, "dst_asset_id").select("src", "dst"))

    cycles = cycle_groups(numbers.select("node"), numbered)
    placed = checkpoint(numbers.join(cycles, "node").join(job_ids.withColumn("is_job", F.lit(1)), "asset_id", "left").select(
        "asset_id", "cycle", F.coalesce("is_job", F.lit(0)).alias("own")))
    before, after = (cycles.select(F.col("node").alias(end), F.col("cycle").alias(name)) for end, name in (("src", "before"), ("dst", "cycle")))
    feeds = checkpoint(numbered.join(before, "src").join(after, "dst").where("before != cycle").select("before", "cycle").distinct())
    waves = run_waves(placed.groupBy("cycle").agg(F.max("own").alias("own")), feeds)

    members = placed.where("own = 1")
    groups = members.groupBy("cycle").agg(F.min("asset_id").alias("group_id"), F.count("*").alias("group_jobs"))
    return members.join(groups, "cycle").join(waves, "cycle").select("asset_id", "group_id", "group_jobs", "wave")
