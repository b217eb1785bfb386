"""rowsmith: move, reshape and check tabular data with Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``),
readers and writers (``sources``), column expressions (``functions``),
end-to-end jobs over a folder of source tables (``plans``) and incremental
loaders (``streaming``).  Every job is a lazy Spark plan; rows never pass
through the driver.
"""

__all__ = ["session"]
