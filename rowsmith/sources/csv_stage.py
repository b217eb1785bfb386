"""Headered CSV files and the stage folders that hold them.

Writing keeps every value intact: text is never trimmed, quotes are doubled
rather than backslash-escaped, and a null is written as an empty unquoted
field while an empty string is written as ``""``.  Reading mirrors that with a
null marker that never occurs in parsed text, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is null; a quoted empty field is "".
    "nullValue": "\u0000",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as headered CSV part files (no index column).

    An empty frame still leaves one header-only file, so an empty extract
    stages a valid file and the load goes on.
    """
    # Decimals with many places would be written with an exponent when small.
    plain = [F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) and f.dataType.scale > 6
             else F.col(f"`{f.name}`") for f in df.schema.fields]
    writer = df.select(*plain).write.mode(mode).options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def all_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read headered CSV with a declared schema, never an inferred one."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("mode", mode).csv(path)


def read_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV that comes without a schema: all columns as text, named by the header."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def stage_put(df: DataFrame, stage_root: str, run_id: str, name: str) -> str:
    """Put a gzip-compressed CSV extract into ``stage_root/run_id/name``.

    Each run writes its own folder, so earlier runs' files stay in the stage
    and a rerun never overwrites them; loads name the folder they read.
    """
    folder = f"{stage_root.rstrip('/')}/{run_id}/{name}"
    return write_csv(df, folder, compression="gzip")


def stage_list(spark: SparkSession, stage_root: str, suffix: str = ".gz") -> DataFrame:
    """List staged files (path, length, modification time) without reading them."""
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", f"*{suffix}")
            .load(stage_root)
            .select("path", "length", "modificationTime"))


def stage_find(spark: SparkSession, stage_root: str, name: str, suffix: str = ".gz") -> str:
    """Return the folder holding the staged file ``name``; fail if none is staged."""
    listing = stage_list(spark, stage_root, suffix).where(F.col("path").contains(f"/{name}/"))
    first = listing.orderBy("path").select("path").limit(1).collect()
    if not first:
        raise FileNotFoundError(f"no staged file named {name!r} under {stage_root}")
    return first[0]["path"].rsplit("/", 1)[0]


def staged_record_counts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Records per staged part file, counted from parsed rows (quoted line breaks count once)."""
    return (read_csv(spark, folder, all_text_schema(schema))
            .groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("records")))
