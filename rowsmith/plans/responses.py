"""Record lists in free-text generator responses: parse, salvage or reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.jsonsalvage import salvage_records
from rowsmith.session import run_folder
from rowsmith.sources import targets


def salvage(spark: SparkSession, responses: DataFrame, rejects_path: str, id_col: str = "id",
            text_col: str = "text") -> DataFrame:
    """(id, status, records) per response; rejected texts go to ``rejects_path`` with their text.

    Rejects never fail the job.  Responses are parsed once, into the run's folder.  Objects that repeat a key are
    valid JSON, so the session accepts them while this runs.
    """
    setting, folder = "spark.sql.variant.allowDuplicateKeys", run_folder(spark, "salvage")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        parsed = responses.select(F.col(id_col), F.col(text_col), salvage_records(F.col(text_col)).alias("_s"))
        parsed.select(id_col, F.when(F.col("_s.status") == "rejected", F.col(text_col)).alias("_rejected"), F.col("_s.status").alias("status"),
                      F.col("_s.records").alias("records")).write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    outcomes = spark.read.parquet(folder)
    targets.append(outcomes.where("status = 'rejected'").select(id_col, F.col("_rejected").alias(text_col)), rejects_path)
    return outcomes.select(id_col, "status", "records")


def salvaged_records(responses: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """One row per salvaged record (id, position, record JSON text)."""
    s = responses.select(F.col(id_col), salvage_records(F.col(text_col)).alias("_s")).where(F.col("_s.json").isNotNull())
    items = F.try_variant_get(F.try_parse_json(F.col("_s.json")), "$", "array<variant>")
    return s.select(id_col, F.posexplode(items).alias("pos", "v")).select(
        id_col, "pos", F.to_json(F.col("v")).alias("record"))
