"""Retail stage jobs: full refresh, validation, strict append, rejects, stage audits.

``retail_stage`` holds one row per line of each staged gzip CSV file
(stage_file, staged_at, line_no, record); line 1 of a file is its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import load as L
from rowsmith.operators.retail import (RETAIL_HEADER, RETAIL_NAMES, RETAIL_SCHEMA, RETAIL_SPECS,
                                       data_lines, parse_records)
from rowsmith.session import new_run_id, run_folder
from rowsmith.sources import csv_stage, targets
from rowsmith.sources.tables import read_table, spread

STAGE_NAME = "retail_sales"


def refresh(spark: SparkSession, stage: DataFrame, run: str):
    """Full refresh of retail_sales from staged records; returns (audit, target path).

    The extract is written as headered gzip CSV (header only when empty) and
    found again by name before the target is touched; only then is the
    target replaced, with good rows loaded and bad rows skipped.
    """
    extract = data_lines(stage).select("stage_file", "line_no", "record")
    run_id = new_run_id()
    L.stage_extract(extract, f"{run}/stage", run_id, STAGE_NAME)
    folder = csv_stage.stage_find(spark, f"{run}/stage/{run_id}", STAGE_NAME)
    staged = csv_stage.read_csv(spark, folder, "stage_file string, line_no string, record string")
    parsed = parse_records(staged.select(F.coalesce("record", F.lit("")).alias("record")))
    target = f"{run}/target/retail_sales"
    audit = L.skip_bad_load(spark, parsed.withColumnRenamed("errors", "_errors"), RETAIL_SPECS, target,
                            mode="overwrite")
    audit.publish(spark, f"{run}/audit/retail_sales")
    return audit, target


def refresh_retail_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """retail_sales fully refreshed from the staged records, bad rows skipped."""
    _, target = refresh(spark, read_table(spark, source_root, "retail_stage"), run_folder(spark, "refresh_retail"))
    return targets.read_target(spark, target)


def retail_store_daily_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Records, quantity and amount per store and day over the retail rows that a refresh loads."""
    return refresh_retail_sales(spark, source_root).groupBy("Store_ID", "Date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("Quantity").alias("quantity"),
        F.sum("Total_Amount").cast("decimal(22,2)").alias("amount"))


def validate_retail_records(spark: SparkSession, source_root: str) -> DataFrame:
    """Each staged data line with its field count and list of problems."""
    stage = read_table(spark, source_root, "retail_stage")
    parsed = parse_records(spread(data_lines(stage)), keep=["stage_file", "line_no"])
    return parsed.select("stage_file", "line_no", "field_count", "errors")


def strict_retail_append(spark: SparkSession, stage: DataFrame, target: str) -> DataFrame:
    """Append every staged record only if all are valid; one audit row either way."""
    targets.ensure_table(spark, target, RETAIL_SCHEMA)
    before = targets.count_rows(spark, target)
    parsed = parse_records(spread(data_lines(stage)))
    counts = parsed.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.size("errors") > 0).alias("bad")).first()
    read, bad = int(counts["read"]), int(counts["bad"])
    loaded = 0
    if bad == 0:
        targets.append(parsed.select(*RETAIL_NAMES), target)
        loaded = read
    after = targets.count_rows(spark, target)
    if after != before + loaded:
        raise RuntimeError(f"target count {after} != {before} + {loaded}")
    status = "loaded" if bad == 0 else "failed"
    return spark.createDataFrame([(read, bad, loaded, status)],
                                 "rows_read bigint, rows_bad bigint, rows_loaded bigint, status string")


def load_retail_strict(spark: SparkSession, source_root: str) -> DataFrame:
    """All-or-nothing append of the staged retail records with an audit row."""
    run = run_folder(spark, "retail_strict")
    return strict_retail_append(spark, read_table(spark, source_root, "retail_stage"), f"{run}/target/retail_sales")


def quarantine(spark: SparkSession, stage: DataFrame, rejects_path: str) -> DataFrame:
    """Write every bad data line with its raw text and reasons; rejects never fail the job."""
    parsed = parse_records(spread(data_lines(stage)), keep=["stage_file", "line_no", "record"])
    bad = parsed.where(F.size("errors") > 0).select("stage_file", "line_no", "record", "errors")
    targets.append(bad, rejects_path)
    return targets.read_target(spark, rejects_path)


def quarantine_retail_rejects(spark: SparkSession, source_root: str) -> DataFrame:
    """Bad staged retail lines, with reasons, in a rejects table."""
    run = run_folder(spark, "retail_rejects")
    return quarantine(spark, read_table(spark, source_root, "retail_stage"), f"{run}/rejects/retail_sales")


def staged_row_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Lines and records per staged file, and whether its first line is the expected header."""
    stage = read_table(spark, source_root, "retail_stage")
    header = F.when(F.col("line_no") == 1, F.col("record") == F.lit(RETAIL_HEADER))
    return (stage.groupBy("stage_file")
            .agg(F.min("staged_at").alias("staged_at"), F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.max(header), F.lit(False)).alias("header_ok"))
            .select("stage_file", "staged_at", "lines", (F.col("lines") - 1).alias("records"), "header_ok"))


def retail_replayed_records(spark: SparkSession, source_root: str) -> DataFrame:
    """Record texts staged more than once, with copies, files and first/last staging time."""
    stage = read_table(spark, source_root, "retail_stage")
    lines = data_lines(stage).where(F.col("record") != "")
    return (lines.groupBy("record")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("stage_file").alias("files"),
                 F.min("staged_at").alias("first_staged_at"), F.max("staged_at").alias("last_staged_at"))
            .where(F.col("copies") > 1))


def late_records(stage: DataFrame, max_days: int = 3) -> DataFrame:
    """Valid records dated more than ``max_days`` before their file was staged."""
    parsed = parse_records(spread(data_lines(stage)), keep=["stage_file", "line_no", "staged_at"])
    days = F.datediff(F.to_date("staged_at"), F.col("Date"))
    return (parsed.where(F.size("errors") == 0)
            .select("stage_file", "line_no", "Record_ID", "Date", "staged_at", days.cast("int").alias("days_late"))
            .where(F.col("days_late") > max_days))


def late_retail_records(spark: SparkSession, source_root: str, max_days: int = 3) -> DataFrame:
    """Valid retail records that arrived more than ``max_days`` days after their date."""
    return late_records(read_table(spark, source_root, "retail_stage"), max_days)


# Reference SQL (DuckDB) for the retail rules.  The CSV field pattern and the
# checks mirror ``functions.csvline`` and ``operators.conform``.
RETAIL_PARSED_CTE = r"""
WITH src AS (
  SELECT stage_file, staged_at, line_no, record,
         regexp_extract_all(',' || record, ',((?:"[^"]*(?:""[^"]*)*")?[^,]*)', 1) AS f
  FROM retail_stage WHERE line_no > 1
), uq AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN regexp_matches(x, '^"([^"]*(?:""[^"]*)*)"$')
                                        THEN replace(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)"$', 1), '""', '"')
                                        ELSE x END) AS u0
  FROM src
), v AS (
  SELECT *, len(f) AS field_count,
         list_transform(u0, lambda x: CASE WHEN x IN ('NULL', 'null', '') THEN NULL ELSE x END) AS u
  FROM uq
), chk AS (
  SELECT *,
    CASE WHEN field_count <> 11 THEN ['fields'] ELSE list_filter([
      CASE WHEN u[1] IS NOT NULL AND length(u[1]) > 50 THEN 'Record_ID:length' END,
      CASE WHEN u[2] IS NOT NULL AND (NOT regexp_matches(u[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(u[2], '%Y-%m-%d') IS NULL) THEN 'Date:type' END,
      CASE WHEN u[3] IS NOT NULL AND length(u[3]) > 20 THEN 'Store_ID:length' END,
      CASE WHEN u[4] IS NOT NULL AND length(u[4]) > 200 THEN 'Product_Name:length' END,
      CASE WHEN u[5] IS NOT NULL AND length(u[5]) > 100 THEN 'Category:length' END,
      CASE WHEN u[6] IS NOT NULL AND (NOT regexp_matches(u[6], '^[+-]?[0-9]+(\.0)?$') OR TRY_CAST(regexp_replace(u[6], '\.0$', '') AS INTEGER) IS NULL) THEN 'Quantity:type' END,
      CASE WHEN u[7] IS NOT NULL AND NOT regexp_matches(u[7], '^[+-]?[0-9]+(\.[0-9]{0,2})?$') THEN 'Unit_Price:type'
           WHEN u[7] IS NOT NULL AND abs(TRY_CAST(u[7] AS DECIMAL(38,2))) >= 100000000 THEN 'Unit_Price:overflow' END,
      CASE WHEN u[8] IS NOT NULL AND NOT regexp_matches(u[8], '^[+-]?[0-9]+(\.[0-9]{0,2})?$') THEN 'Total_Amount:type'
           WHEN u[8] IS NOT NULL AND abs(TRY_CAST(u[8] AS DECIMAL(38,2))) >= 10000000000 THEN 'Total_Amount:overflow' END,
      CASE WHEN u[9] IS NOT NULL AND length(u[9]) > 50 THEN 'Customer_ID:length' END,
      CASE WHEN u[10] IS NOT NULL AND length(u[10]) > 100 THEN 'Sales_Rep:length' END,
      CASE WHEN u[11] IS NOT NULL AND length(u[11]) > 50 THEN 'Region:length' END
    ], lambda e: e IS NOT NULL) END AS errors
  FROM v
), parsed AS (
  SELECT stage_file, staged_at, line_no, record, field_count, errors,
    u[1] AS Record_ID, TRY_CAST(u[2] AS DATE) AS Date, u[3] AS Store_ID, u[4] AS Product_Name, u[5] AS Category,
    TRY_CAST(regexp_replace(u[6], '\.0$', '') AS INTEGER) AS Quantity, TRY_CAST(u[7] AS DECIMAL(10,2)) AS Unit_Price,
    TRY_CAST(u[8] AS DECIMAL(12,2)) AS Total_Amount, u[9] AS Customer_ID, u[10] AS Sales_Rep, u[11] AS Region
  FROM chk
)
"""

VALIDATE_RETAIL_RECORDS_SQL = RETAIL_PARSED_CTE + """
SELECT stage_file, line_no, field_count, errors FROM chk
"""

REFRESH_RETAIL_SALES_SQL = RETAIL_PARSED_CTE + """
SELECT Record_ID, Date, Store_ID, Product_Name, Category, Quantity, Unit_Price, Total_Amount,
       Customer_ID, Sales_Rep, Region
FROM parsed WHERE len(errors) = 0
"""

QUARANTINE_RETAIL_REJECTS_SQL = RETAIL_PARSED_CTE + """
SELECT stage_file, line_no, record, errors FROM chk WHERE len(errors) > 0
"""

LOAD_RETAIL_STRICT_SQL = RETAIL_PARSED_CTE + """
SELECT count(*) AS rows_read, count(*) FILTER (WHERE len(errors) > 0) AS rows_bad,
       CASE WHEN count(*) FILTER (WHERE len(errors) > 0) = 0 THEN count(*) ELSE 0 END AS rows_loaded,
       CASE WHEN count(*) FILTER (WHERE len(errors) > 0) = 0 THEN 'loaded' ELSE 'failed' END AS status
FROM chk
"""

LATE_RETAIL_RECORDS_SQL = RETAIL_PARSED_CTE + """
SELECT stage_file, line_no, Record_ID, Date, staged_at,
       CAST(date_diff('day', Date, CAST(staged_at AS DATE)) AS INTEGER) AS days_late
FROM parsed WHERE len(errors) = 0 AND date_diff('day', Date, CAST(staged_at AS DATE)) > 3
"""

STAGED_ROW_COUNTS_SQL = """
SELECT stage_file, min(staged_at) AS staged_at, count(*) AS lines, count(*) - 1 AS records,
       coalesce(bool_or(line_no = 1 AND record = 'Record_ID,Date,Store_ID,Product_Name,Category,Quantity,Unit_Price,Total_Amount,Customer_ID,Sales_Rep,Region'), false) AS header_ok
FROM retail_stage GROUP BY stage_file
"""

RETAIL_REPLAYED_RECORDS_SQL = """
SELECT record, count(*) AS copies, count(DISTINCT stage_file) AS files,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM retail_stage WHERE line_no > 1 AND record <> ''
GROUP BY record HAVING count(*) > 1
"""
