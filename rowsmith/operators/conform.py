"""Convert text columns to declared types and list each row's problems.

A row is bad when a non-null value cannot take its declared type: a
malformed or out-of-range integer, a malformed decimal or one with too many
integer digits, an impossible date, or text over its declared length.  The
check yields ``_errors``, an array of ``<column>:<reason>`` in column order,
which both load policies share: strict loads fail on any bad row, skip-bad
loads keep only rows with an empty list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bare DECIMAL is read with cents kept; decimal(10,0) would round 12.50 to 13.
BARE_DECIMAL = "decimal(18,2)"

INT_PATTERN = r"^[+-]?[0-9]+(\.0)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


@dataclass(frozen=True)
class ColumnSpec:
    """One declared target column: name, Spark type and optional text length limit."""

    name: str
    data_type: T.DataType
    max_length: int | None = None
    declared: str = ""


def parse_declared_type(text: str, bare_decimal: str = BARE_DECIMAL) -> tuple[T.DataType, int | None]:
    """Map a declared SQL type (VARCHAR(50), INT, DECIMAL(10,2), DATE, ...) to a Spark type."""
    t = text.strip().upper()
    m = re.fullmatch(r"(?:VAR)?CHAR\s*\(\s*(\d+)\s*\)", t)
    if m:
        return T.StringType(), int(m.group(1))
    if t in ("STRING", "TEXT", "VARCHAR", "NVARCHAR"):
        return T.StringType(), None
    if t in ("INT", "INTEGER"):
        return T.IntegerType(), None
    if t in ("BIGINT", "LONG"):
        return T.LongType(), None
    if t == "DECIMAL" or t == "NUMERIC":
        return T._parse_datatype_string(bare_decimal), None
    m = re.fullmatch(r"(?:DECIMAL|NUMERIC)\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2))), None
    if t == "DATE":
        return T.DateType(), None
    if t in ("TIMESTAMP", "TIMESTAMP_NTZ", "DATETIME"):
        return T.TimestampNTZType(), None
    if t in ("BOOLEAN", "BOOL"):
        return T.BooleanType(), None
    if t in ("DOUBLE", "FLOAT"):
        return T.DoubleType(), None
    raise ValueError(f"unsupported declared type {text!r}")


def declared_columns(pairs, bare_decimal: str = BARE_DECIMAL) -> list[ColumnSpec]:
    """Column specs from ordered (name, declared type) pairs."""
    specs = []
    for name, declared in pairs:
        dt, n = parse_declared_type(declared, bare_decimal)
        specs.append(ColumnSpec(name, dt, n, declared))
    return specs


def spark_schema(specs: list[ColumnSpec]) -> T.StructType:
    return T.StructType([T.StructField(s.name, s.data_type, True) for s in specs])


def _decimal_pattern(scale: int) -> str:
    return r"^[+-]?[0-9]+(\.[0-9]{0,%d})?$" % scale if scale > 0 else r"^[+-]?[0-9]+$"


def typed_value(v: Column, spec: ColumnSpec) -> tuple[Column, Column]:
    """(typed value, error reason or null) for text ``v`` under ``spec``."""
    dt = spec.data_type
    if isinstance(dt, T.StringType):
        bad = F.when(F.length(v) > spec.max_length, F.lit("length")) if spec.max_length else F.lit(None)
        return v, bad.cast("string")
    if isinstance(dt, (T.IntegerType, T.LongType)):
        digits = F.regexp_replace(v, r"\.0$", "")
        typed = F.when(v.rlike(INT_PATTERN), digits.try_cast(dt))
        return typed, F.when(typed.isNull(), F.lit("type"))
    if isinstance(dt, T.DecimalType):
        well_formed = v.rlike(_decimal_pattern(dt.scale))
        typed = F.when(well_formed, v.try_cast(dt))
        reason = F.when(~well_formed, F.lit("type")).when(typed.isNull(), F.lit("overflow"))
        return typed, reason
    if isinstance(dt, T.DateType):
        typed = F.when(v.rlike(DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))
        return typed, F.when(typed.isNull(), F.lit("type"))
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        typed = F.when(v.rlike(TIMESTAMP_PATTERN), F.regexp_replace(v, "T", " ").try_cast(dt))
        return typed, F.when(typed.isNull(), F.lit("type"))
    if isinstance(dt, T.BooleanType):
        typed = F.when(F.lower(v) == "true", F.lit(True)).when(F.lower(v) == "false", F.lit(False))
        return typed, F.when(typed.isNull(), F.lit("type"))
    typed = v.try_cast(dt)
    return typed, F.when(typed.isNull(), F.lit("type"))


def conform_columns(values: list[Column], specs: list[ColumnSpec]) -> tuple[list[Column], Column]:
    """Typed columns plus the ``_errors`` array for parallel text values and specs."""
    typed_cols, reasons = [], []
    no_error = F.array().cast("array<string>")
    for v, spec in zip(values, specs):
        typed, reason = typed_value(v, spec)
        typed_cols.append(typed.cast(spec.data_type).alias(spec.name))
        if isinstance(spec.data_type, T.StringType) and not spec.max_length:
            continue  # unbounded text always fits
        # One-element or empty arrays joined by concat keep the check inside generated code.
        reasons.append(F.when(v.isNotNull() & reason.isNotNull(),
                              F.array(F.concat(F.lit(spec.name + ":"), reason))).otherwise(no_error))
    errors = F.concat(*reasons) if reasons else no_error
    return typed_cols, errors


def conform_schema(df: DataFrame, specs: list[ColumnSpec], keep: list[str] | None = None) -> DataFrame:
    """Typed view of an all-text frame whose columns bind to ``specs`` by position.

    Adds ``_errors``; columns named in ``keep`` pass through in front.
    """
    data_cols = [c for c in df.columns if c not in (keep or [])]
    if len(data_cols) != len(specs):
        raise ValueError(f"{len(data_cols)} fields given, {len(specs)} declared")
    values = [F.col(f"`{c}`").cast("string") for c in data_cols]
    typed, errors = conform_columns(values, specs)
    return df.select(*[F.col(f"`{k}`") for k in (keep or [])], *typed, errors.alias("_errors"))


def is_good(errors: Column | None = None) -> Column:
    return F.size(F.col("_errors") if errors is None else errors) == 0
