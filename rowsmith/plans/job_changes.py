"""Jobs over the lineage graph that plan runs and trace what changed behind a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import lineage as G
from rowsmith.operators.run_order import run_order
from rowsmith.plans.lineage import lineage_upstream
from rowsmith.sources.tables import read_table


def plan_job_runs(spark: SparkSession, source_root: str) -> DataFrame:
    """A wave for every job, so that each job runs after those that feed it; jobs that feed each other stay together."""
    return run_order(read_table(spark, source_root, "lineage_assets"), read_table(spark, source_root, "lineage_edges"))


def report_changes(upstream: DataFrame, assets: DataFrame, events: DataFrame) -> DataFrame:
    """(asset_id, push_id, pushed_at, changed_jobs, depth) for reports and the pushes that changed a job upstream of them.

    ``upstream`` has asset_id, upstream_asset_id and depth.  A push changes all jobs named like one of its job files.
    """
    path = F.col("path")
    files = G.push_paths(events).where(path.endswith(".py")).select("push_id", G.path_stem(path).alias("name")).distinct()
    changed = files.join(G.jobs(assets).select(F.col("asset_id").alias("upstream_asset_id"), "name"), "name").select("push_id", "upstream_asset_id").distinct()
    reports = upstream.join(assets.where("asset_group = 'report'").select("asset_id"), "asset_id", "left_semi")
    pairs = reports.join(changed, "upstream_asset_id").groupBy("asset_id", "push_id").agg(
        F.count("*").alias("changed_jobs"), F.min("depth").alias("depth"))
    times = events.groupBy("push_id").agg(F.min("pushed_at").alias("pushed_at"))
    return pairs.join(times, "push_id").select("asset_id", "push_id", "pushed_at", "changed_jobs", "depth")


def trace_report_changes(spark: SparkSession, source_root: str) -> DataFrame:
    """For every report, the pushes that may have altered its figures."""
    return report_changes(lineage_upstream(spark, source_root), read_table(spark, source_root, "lineage_assets"), read_table(spark, source_root, "push_events"))
