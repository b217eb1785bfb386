"""Database reads and writes over JDBC.

Connection details (url, user, password, driver) come from the caller; the
library names no vendor.  Reads are partitioned on a numeric or date column
so a large table is fetched by many tasks, and writes are batched per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, props: dict | None = None,
               partition_column: str | None = None, lower=None, upper=None,
               num_partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """Run ``query`` at the source and return every row.

    The query is wrapped as a derived table so it can be split on
    ``partition_column`` (the ``query`` option cannot be partitioned).
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) extract_q")
              .option("fetchsize", fetch_size))
    for key, value in (props or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_table(spark: SparkSession, url: str, table: str, props: dict | None = None,
               partition_column: str | None = None, lower=None, upper=None,
               num_partitions: int = 1) -> DataFrame:
    """Read a whole table; column names come from the source."""
    return read_query(spark, url, f"SELECT * FROM {table}", props, partition_column, lower, upper,
                      num_partitions)


def append(df: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 100,
           num_partitions: int | None = None, isolation: str = "READ_COMMITTED") -> None:
    """Append rows to a database table in ``batch_size``-row batches, one connection per task.

    Each task commits its own transaction.  For an all-or-nothing append use
    ``append_atomic``.
    """
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("isolationLevel", isolation))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (props or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_atomic(df: DataFrame, url: str, table: str, staging_table: str, run_sql,
                  props: dict | None = None, batch_size: int = 100) -> None:
    """All-or-nothing append: write a staging table in parallel, then one INSERT ... SELECT.

    ``run_sql(statement)`` runs a statement on the target database inside one
    transaction (the caller's connection helper).  Columns bind by name.
    """
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", staging_table)
     .option("batchsize", batch_size).options(**(props or {})).save())
    cols = ", ".join(df.columns)
    run_sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table}")
