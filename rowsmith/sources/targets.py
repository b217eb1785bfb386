"""Path-addressed Parquet tables used as load targets.

A target is a folder of Parquet files.  Spark's file commit protocol makes
each write visible only when the job commits, so a failed write adds nothing.

A full refresh never touches the rows it replaces.  It writes a new version
beside them, in ``_versions/<number>``, and marks it as complete with an empty
file when all rows are written; readers take the newest complete version.  So a
refresh that fails midway leaves the old rows readable, and readers that already
began keep theirs.  Older versions stay until someone removes their folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` (local, HDFS or object store), and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    files, found = hadoop_path(spark, path)
    return files.exists(found)


def version_folder(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/_versions/{number:06d}"


def version_numbers(spark: SparkSession, path: str, mark: str) -> list[int]:
    """The versions of a target that have ``mark``: started or complete."""
    files, folder = hadoop_path(spark, f"{path.rstrip('/')}/_versions")
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.split(".")[0]) for name in names if name.endswith(f".{mark}"))


def set_mark(spark: SparkSession, path: str, number: int, mark: str) -> bool:
    """Create a version's mark; False if another run already has."""
    files, found = hadoop_path(spark, f"{version_folder(path, number)}.{mark}")
    return files.createNewFile(found)


def begin_version(spark: SparkSession, path: str) -> int:
    """Claim the next version number, so refreshes that run at the same time write apart."""
    number = max(version_numbers(spark, path, "started"), default=0) + 1
    while not set_mark(spark, path, number, "started"):
        number += 1
    return number


def finish_version(spark: SparkSession, path: str, number: int) -> None:
    """Make a version readable.  Of several, the one that began last counts."""
    set_mark(spark, path, number, "complete")


def rows_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds a target's rows: its newest complete version, or the target itself before any refresh."""
    complete = version_numbers(spark, path, "complete")
    return version_folder(path, complete[-1]) if complete else path


def table_exists(spark: SparkSession, path: str) -> bool:
    if not path_exists(spark, path):
        return False
    try:
        read_target(spark, path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` if absent; True when it was created."""
    if not schema.fields:
        raise ValueError("a target needs at least one declared column")
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(path)
    return True


def read_target(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(rows_folder(spark, path))


def count_rows(spark: SparkSession, path: str) -> int:
    """Row count of a target; Parquet answers it from file footers."""
    return read_target(spark, path).count() if table_exists(spark, path) else 0


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name and type columns by position after checking the count matches."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns given, target declares {len(schema.fields)}")
    return df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, schema.fields)])


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns by name; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(rows_folder(df.sparkSession, path))


def replace(df: DataFrame, path: str) -> None:
    """Full refresh: the target ends holding exactly ``df``, or what it held before if the write fails."""
    number = begin_version(df.sparkSession, path)
    df.write.parquet(version_folder(path, number))
    finish_version(df.sparkSession, path, number)


def append_existing_by_name(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Insert into an existing target binding columns by name; the target's types rule.

    Returns the rows as bound to the target.  A missing target is an error and
    nothing is written.
    """
    if not table_exists(spark, path):
        raise FileNotFoundError(f"target {path} does not exist")
    bound = bind_by_name(df, read_target(spark, path).schema)
    append(bound, path)
    return bound
