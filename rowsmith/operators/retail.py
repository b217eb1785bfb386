"""Staged retail sales records: parse, validate and type each CSV line.

The rules, shared by every retail job:

* a record is one CSV line (see ``functions.csvline``); after unquoting, a
  field equal to ``NULL``, ``null`` or the empty string is null;
* a line is bad if it has other than 11 fields (reason ``fields``, nothing
  else checked), or a non-null value breaks its declared type: text over its
  length (``length``), a malformed integer, decimal or date or an impossible
  date (``type``), a well-formed decimal with too many integer digits
  (``overflow``).  Text is never trimmed, so spaces make numbers bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.csvline import csv_fields, unquote
from rowsmith.functions.text import NULL_TOKENS, null_tokens
from rowsmith.operators.conform import conform_columns, declared_columns, spark_schema

#: The declared retail_sales target, in load order.
RETAIL_COLUMNS = [
    ("Record_ID", "VARCHAR(50)"), ("Date", "DATE"), ("Store_ID", "VARCHAR(20)"),
    ("Product_Name", "VARCHAR(200)"), ("Category", "VARCHAR(100)"), ("Quantity", "INTEGER"),
    ("Unit_Price", "DECIMAL(10,2)"), ("Total_Amount", "DECIMAL(12,2)"), ("Customer_ID", "VARCHAR(50)"),
    ("Sales_Rep", "VARCHAR(100)"), ("Region", "VARCHAR(50)"),
]
RETAIL_SPECS = declared_columns(RETAIL_COLUMNS)
RETAIL_SCHEMA = spark_schema(RETAIL_SPECS)
RETAIL_NAMES = [name for name, _ in RETAIL_COLUMNS]

#: The header line every staged retail file starts with.
RETAIL_HEADER = ",".join(RETAIL_NAMES)


def parse_records(lines: DataFrame, record_col: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Typed retail columns, ``field_count`` and ``errors`` for each line.

    ``keep`` columns pass through in front.  Good lines have an empty
    ``errors`` list; their typed columns are the values to load.  The cleaned
    field texts get their own projection so each is computed once and then
    shared by the type checks and the typed values.
    """
    keep = keep or []
    n = len(RETAIL_SPECS)
    split = lines.select(*keep, csv_fields(F.col(record_col)).alias("_fields"))
    cleaned = split.select(
        *keep, F.size("_fields").cast("int").alias("field_count"),
        *[null_tokens(unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))), NULL_TOKENS).alias(f"_v{i}")
          for i in range(n)])
    typed, errors = conform_columns([F.col(f"_v{i}") for i in range(n)], RETAIL_SPECS)
    good_count = F.col("field_count") == n
    parsed = cleaned.select(
        *keep,
        *[F.when(good_count, t).alias(s.name) for t, s in zip(typed, RETAIL_SPECS)],
        "field_count",
        F.when(good_count, errors).otherwise(F.array(F.lit("fields"))).alias("errors"))
    # As generated rows, the results are computed once; filters on them don't repeat the parsing.
    return parsed.select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")


def data_lines(stage: DataFrame) -> DataFrame:
    """Staged lines after each file's header line."""
    return stage.where(F.col("line_no") > 1)


def good_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return parsed.where(F.size("errors") == 0).select(*(keep or []), *RETAIL_NAMES)
