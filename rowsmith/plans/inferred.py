"""Load headered CSV extracts that come without a declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import load as L
from rowsmith.operators.infer import InferredColumn, blank_to_null, infer_columns, with_types
from rowsmith.session import new_run_id, run_folder
from rowsmith.sources import csv_stage, targets
from rowsmith.sources.tables import CUSTOMER_SOURCE_TABLES, read_table

#: The tables that are exchanged as CSV files without a schema.
UNTYPED_TABLES = (*CUSTOMER_SOURCE_TABLES, "salesorders", "salesorderitems", "businesspartners")


def load_untyped(spark: SparkSession, folder: str, target: str) -> list[InferredColumn]:
    """Replace ``target`` by the CSV files of ``folder`` in the types found in them; return its columns.

    Every record is kept, and the target written back as CSV gives the same text.
    """
    text = csv_stage.read_untyped(spark, folder)
    columns = infer_columns(text)
    targets.replace(with_types(text, columns), target)
    return columns


def load_csv_inferred(spark: SparkSession, source_root: str) -> DataFrame:
    """Each column's type, rows and filled values after loading every untyped table from its staged CSV files."""
    run = run_folder(spark, "load_inferred")

    def load(table: str) -> list[tuple]:
        folder = L.stage_extract(blank_to_null(read_table(spark, source_root, table)), f"{run}/stage", new_run_id(), table)
        columns = load_untyped(spark, folder, f"{run}/target/{table}")
        return [(table, c.name, place, c.data_type, c.rows, c.filled) for place, c in enumerate(columns, 1)]

    with ThreadPoolExecutor(4) as loads:  # side by side, since a small table leaves most cores idle
        found = [row for rows in loads.map(load, UNTYPED_TABLES) for row in rows]
    return spark.createDataFrame(found, "table_name string, column_name string, position int, data_type string, rows bigint, filled bigint")
