"""Jobs in a session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

CALLS = """
import sys
from pyspark.sql import SparkSession
from rowsmith.plans import generate, quality
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert spark.sparkContext.getCheckpointDir() is None
job, folder = {"gate": quality.gated_load, "orders": generate.generate_orders}[sys.argv[1]], sys.argv[2]
print("rows", job(spark, folder).count())
"""


def test_each_kind_of_checkpoint(small, tmp_path):
    plain = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}  # no defaults from the host
    for job in ("orders", "gate"):
        run = subprocess.run([sys.executable, "-c", CALLS, job, small], capture_output=True, text=True, env=plain)
        assert "rows" in run.stdout, run.stderr[-2000:]
