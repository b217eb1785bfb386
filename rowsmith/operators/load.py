"""Load policies: strict staged append, skip-bad refresh, direct append; with audits.

Every load returns an audit of row counts so a caller can check
``rows_after == rows_before + rows_loaded`` and ``rows_read == rows_loaded +
rows_rejected``.  A staged load counts its rows three times, when they are
extracted, in the staged files and when they are read from there, so a staged
file that is lost or cut short stops it.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import nan_to_null
from rowsmith.operators.conform import ColumnSpec, conform_schema, is_good, spark_schema
from rowsmith.session import new_run_id
from rowsmith.sources import csv_stage, targets
from rowsmith.sources.tables import spread


class StrictLoadError(RuntimeError):
    """A strict load met a bad row; nothing was written."""


class EmptyInputError(RuntimeError):
    """A job that needs rows got none."""


@dataclass
class LoadAudit:
    rows_before: int
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    rows_after: int
    status: str = "loaded"
    rows_extracted: int | None = None
    rows_staged: int | None = None

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [tuple(asdict(self).values())],
            "rows_before bigint, rows_read bigint, rows_loaded bigint, rows_rejected bigint, "
            "rows_after bigint, status string, rows_extracted bigint, rows_staged bigint")

    def check(self) -> "LoadAudit":
        """Raise unless read = loaded + rejected = extracted = staged and, for appends, after = before + loaded.

        Direct loads have no staged files, so they leave out the last two counts.
        """
        if any(count not in (None, self.rows_read) for count in (self.rows_extracted, self.rows_staged)):
            raise RuntimeError(f"audit mismatch: extracted {self.rows_extracted}, staged {self.rows_staged}, read {self.rows_read}")
        if self.rows_read != self.rows_loaded + self.rows_rejected:
            raise RuntimeError(f"audit mismatch: read {self.rows_read} != loaded + rejected")
        if self.status != "replaced" and self.rows_after != self.rows_before + self.rows_loaded:
            raise RuntimeError(f"audit mismatch: after {self.rows_after} != before {self.rows_before} "
                               f"+ loaded {self.rows_loaded}")
        return self

    def publish(self, spark: SparkSession, path: str) -> "LoadAudit":
        """Append this audit row to the audit table at ``path``."""
        self.frame(spark).coalesce(1).write.mode("append").parquet(path)
        return self


def guard_non_empty(df: DataFrame, on_empty: str = "skip") -> bool:
    """Apply a policy to an empty input: ``skip`` (False), ``fail`` (raise) or ``load`` (True)."""
    if on_empty not in ("skip", "fail", "load"):
        raise ValueError(f"unknown policy {on_empty!r}")
    if on_empty == "load":
        return True
    if df.isEmpty():
        if on_empty == "fail":
            raise EmptyInputError("input has no rows")
        return False
    return True


def stage_extract(df: DataFrame, stage_root: str, run_id: str, name: str, rows: Observation | None = None) -> str:
    """Write an extract as headered gzip CSV in this run's stage folder, in files of even size.

    ``rows`` observes how many rows are written, as ``n``.
    """
    df = spread(df)
    return csv_stage.stage_put(df.observe(rows, F.count(F.lit(1)).alias("n")) if rows else df, stage_root, run_id, name)


def stage_and_count(extract: DataFrame, stage_root: str, name: str, schema) -> tuple[str, int, int]:
    """Stage an extract; return its folder, the rows written, and the records found in the staged files."""
    written = Observation(name)
    folder = stage_extract(extract, stage_root, new_run_id(), name, written)
    staged = csv_stage.staged_record_counts(extract.sparkSession, folder, schema).agg(F.sum("records")).first()[0]
    return folder, int(written.get.get("n", 0)), staged or 0


def read_staged(spark: SparkSession, folder: str, specs: list[ColumnSpec]) -> DataFrame:
    """Staged CSV as all-text columns named by the declared schema; a wrong number of fields fails the read."""
    text_schema = csv_stage.all_text_schema(spark_schema(specs))
    return csv_stage.read_csv(spark, folder, text_schema, mode="FAILFAST")


def strict_append(spark: SparkSession, staged: DataFrame, specs: list[ColumnSpec], target: str,
                  rows_extracted: int | None = None, rows_staged: int | None = None) -> LoadAudit:
    """Append every staged row, or none: one bad row fails the load.

    One pass: the append job itself fails on the first bad row, and Spark's
    commit protocol then discards every task's output, so nothing reaches the
    target.  Only on that failure path is the data read again, to count the
    bad rows for the error.  The target is created from the declared schema if
    absent.  If the number of staged records is known and differs from the
    rows extracted, nothing is loaded either.
    """
    if rows_extracted != rows_staged:
        raise StrictLoadError(f"{rows_extracted} rows were extracted, but {rows_staged} records are staged; nothing loaded")
    schema = spark_schema(specs)
    created = targets.ensure_table(spark, target, schema)
    before = 0 if created else targets.count_rows(spark, target)
    read, loaded = Observation("strict_read"), Observation("strict_append")
    conformed = conform_schema(staged, specs)
    first = schema.fields[0].name
    guarded = conformed.observe(read, F.count(F.lit(1)).alias("n")).select(
        F.when(~is_good(), F.raise_error(F.concat(F.lit("bad row: "), F.array_join("_errors", "; "))))
        .otherwise(F.col(first)).alias(first),
        *[f.name for f in schema.fields[1:]])
    try:
        targets.append(guarded.observe(loaded, F.count(F.lit(1)).alias("n")), target)
    except Exception as exc:
        if "MALFORMED" in str(exc).upper():
            raise StrictLoadError("a staged record has too few or too many fields; nothing loaded") from exc
        counts = conformed.agg(F.count(F.lit(1)).alias("n"), F.count_if(~is_good()).alias("bad")).first()
        if counts["bad"]:
            raise StrictLoadError(f"{counts['bad']} of {counts['n']} rows cannot take the declared types; "
                                  "nothing loaded") from exc
        raise
    after = targets.count_rows(spark, target)
    return LoadAudit(before, int(read.get.get("n", 0)), int(loaded.get.get("n", 0)), 0, after,
                     rows_extracted=rows_extracted, rows_staged=rows_staged).check()


def skip_bad_load(spark: SparkSession, conformed: DataFrame, specs: list[ColumnSpec], target: str,
                  mode: str = "append", keep: list[str] | None = None) -> LoadAudit:
    """Load the good rows of a conformed frame and skip the bad ones, in one pass.

    Read and rejected counts are observed while the write runs.
    """
    schema = spark_schema(specs)
    if mode == "append":
        targets.ensure_table(spark, target, schema)
        before = targets.count_rows(spark, target)
    else:
        before = 0
    obs = Observation("skip_bad")
    observed = conformed.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if(~is_good()).alias("bad"))
    good = observed.where(is_good()).select(*(keep or []), *[f.name for f in schema.fields])
    if mode == "append":
        targets.append(good, target)
    else:
        targets.replace(good, target)
    metrics = obs.get
    read, bad = int(metrics.get("read", 0)), int(metrics.get("bad", 0))
    after = targets.count_rows(spark, target)
    return LoadAudit(before, read, read - bad, bad, after, "loaded" if mode == "append" else "replaced").check()


def direct_append(spark: SparkSession, extract: DataFrame, specs: list[ColumnSpec], target: str,
                  on_empty: str = "skip") -> LoadAudit:
    """Append an extract straight into a target, binding columns by position.

    The target is created from the declared schema if absent.  An empty
    extract leaves the target untouched.  No de-duplication: each run appends
    another copy.  The extract is kept on executor disks between the
    emptiness check and the write so the join runs once.
    """
    schema = spark_schema(specs)
    targets.ensure_table(spark, target, schema)
    before = targets.count_rows(spark, target)
    bound = targets.bind_by_position(spread(extract), schema)
    bound = bound.select(*[nan_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("double", "float")
                           else F.col(f.name) for f in schema.fields])
    bound = bound.persist(StorageLevel.DISK_ONLY)
    try:
        if not guard_non_empty(bound, on_empty):
            return LoadAudit(before, 0, 0, 0, before, status="skipped")
        obs = Observation("direct_append")
        targets.append(bound.observe(obs, F.count(F.lit(1)).alias("n")), target)
        n = int(obs.get.get("n", 0))
    finally:
        bound.unpersist()
    after = targets.count_rows(spark, target)
    return LoadAudit(before, n, n, 0, after).check()
