"""Incremental retail loads with Structured Streaming.

Staged files land in a folder as Parquet files of their lines
(stage_file, staged_at, line_no, record); every staged file's lines are
inside one landed file, so a micro-batch always sees whole staged files.
The file source's checkpoint records which landed files were processed, so
a stopped job resumes where it left off and a rerun with nothing new adds
nothing.  Writes are idempotent per micro-batch (the file sink's log, or a
batch-id partition overwritten on replay), which makes the loads exactly-once.
Handlers that use a micro-batch several times keep it persisted only while
they run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.retail import RETAIL_NAMES, RETAIL_SCHEMA, data_lines, good_rows, parse_records
from rowsmith.sources.targets import table_exists

#: Files in one micro-batch unless a caller says otherwise; later batches take the rest.
MOST_FILES = 1000

STAGE_LINE_SCHEMA = "stage_file string, staged_at timestamp_ntz, line_no int, record string"


def stage_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = MOST_FILES) -> DataFrame:
    reader = spark.readStream.schema(STAGE_LINE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def staged_file_stream(spark: SparkSession, stage_dir: str, pattern: str = "*.gz",
                       max_files_per_trigger: int | None = MOST_FILES) -> DataFrame:
    """Staged CSV files as a stream of their lines: (stage_file, staged_at, line_no, record).

    Lines are read and numbered one after another while the file is being
    decompressed, so a task holds a batch of lines whatever the file's size.
    ``staged_at`` is the file's modification time.  Only compressed files have
    exact line numbers, since Spark splits others over tasks; a split file is an
    error.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(stage_dir).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_name").alias("stage_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("staged_at"),
        F.regexp_replace("value", r"\r\z", "").alias("record"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each line with its number; a task reads its files one after another, each in order."""
        path, lines_before = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if pc.max(batch.column("block_start")).as_py():
                raise ValueError(f"can't number the lines of a split file: {batch.column('path')[0]}")
            paths = batch.column("path")
            starts = np.flatnonzero(pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)) + 1
            starts = np.concatenate([[0], starts])
            numbers = np.arange(1, len(paths) + 1) - np.repeat(starts, np.diff(np.append(starts, len(paths))))
            if paths[0].as_py() == path:
                numbers[:starts[1] if len(starts) > 1 else None] += lines_before
            path, lines_before = paths[-1].as_py(), int(numbers[-1])
            yield pa.RecordBatch.from_arrays([batch.column("stage_file"), batch.column("staged_at"), pa.array(numbers, pa.int32()), batch.column("record")],
                                             names=["stage_file", "staged_at", "line_no", "record"])

    return lines.mapInArrow(numbered, STAGE_LINE_SCHEMA)


def ingest_staged_files(spark: SparkSession, stage_dir: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = MOST_FILES) -> None:
    """Load the good lines of every newly staged CSV file into ``target``; skip bad lines."""
    lines = staged_file_stream(spark, stage_dir, max_files_per_trigger=max_files_per_trigger)
    good = good_rows(parse_records(data_lines(lines), keep=["stage_file"]), keep=["stage_file"])
    _run(good.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ingest_new_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = MOST_FILES) -> None:
    """Load the good lines of every newly landed file into ``target``; skip bad lines."""
    lines = stage_stream(spark, landing, max_files_per_trigger)
    good = good_rows(parse_records(data_lines(lines), keep=["stage_file"]), keep=["stage_file"])
    _run(good.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def _file_counts(batch: DataFrame) -> DataFrame:
    parsed = parse_records(data_lines(batch), keep=["stage_file"])
    return parsed.groupBy("stage_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.size("errors") == 0).alias("rows_loaded"),
        F.count_if(F.size("errors") > 0).alias("rows_rejected"))


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def audit_new_files(spark: SparkSession, landing: str, audit_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = MOST_FILES) -> None:
    """Append one audit row per newly landed staged file: lines read, loaded, rejected."""
    files = stage_stream(spark, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seen = batch.select("stage_file").distinct()
            counts = seen.join(_file_counts(batch), "stage_file", "left").select(
                "stage_file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("rows_read", "rows_loaded", "rows_rejected")])
            _overwrite_batch(counts, audit_path, batch_id)
        finally:
            batch.unpersist()

    _run(files.writeStream.foreachBatch(handle), checkpoint)


def gated_ingest_new_files(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                           threshold: float = 95.0, max_files_per_trigger: int | None = MOST_FILES) -> None:
    """Load a newly landed file's good lines only when its good share reaches ``threshold``.

    A file's ``good_pct`` is 100 * good data lines / data lines (0 without
    data lines).  Files below the threshold load nothing: they are recorded in
    ``quarantine`` with their ``good_pct``, and all their lines, the header
    too, go to the folder beside it whose name ends in ``_lines``.
    """
    lines = stage_stream(spark, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _decide_and_load(batch, batch_id)
        finally:
            batch.unpersist()

    def _decide_and_load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(data_lines(batch), keep=["stage_file"])
        seen = batch.select("stage_file").distinct()
        per_file = parsed.groupBy("stage_file").agg(F.count_if(F.size("errors") == 0).alias("good"),
                                                    F.count(F.lit(1)).alias("lines"))
        decided = (seen.join(per_file, "stage_file", "left")
                   .select("stage_file",
                           F.coalesce(F.round(F.lit(100.0) * F.col("good") / F.col("lines"), 2),
                                      F.lit(0.0)).alias("good_pct"),
                           # exact comparison: 100 * good >= threshold * lines
                           F.when(F.col("lines") > 0,
                                  F.col("good").cast("decimal(20,0)") * 100
                                  >= F.lit(threshold).cast("decimal(7,2)") * F.col("lines"))
                           .otherwise(F.lit(threshold <= 0)).alias("passed")))
        good = good_rows(parsed, keep=["stage_file"]).join(decided.where("passed").select("stage_file"),
                                                           "stage_file", "left_semi")
        _overwrite_batch(good, target, batch_id)
        failed = decided.where(~F.col("passed")).select("stage_file", "good_pct")
        _overwrite_batch(failed, quarantine, batch_id)
        _overwrite_batch(batch.join(failed.select("stage_file"), "stage_file", "left_semi"), f"{quarantine}_lines", batch_id)

    _run(lines.writeStream.foreachBatch(handle), checkpoint)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Rows loaded by the streams: stage_file plus the eleven typed retail columns."""
    if not table_exists(spark, target):
        return spark.createDataFrame([], T.StructType([T.StructField("stage_file", T.StringType())]
                                                      + RETAIL_SCHEMA.fields))
    return spark.read.parquet(target).select("stage_file", *RETAIL_NAMES)
