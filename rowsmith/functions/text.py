"""Column expressions for text: null tokens, text conversion, paths and defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field values the retail load reads as null.  ``Null`` is not one of them.
NULL_TOKENS = ("NULL", "null", "")


def null_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the text is one of ``tokens``, else the text unchanged."""
    return F.when(~c.isin(*tokens), c)


def nan_to_null(c: Column) -> Column:
    """Null for NaN floats, so both None and NaN load as null."""
    return F.when(~F.isnan(c), c)


def as_text(c: Column, data_type: T.DataType) -> Column:
    """Text form of a value with nulls kept null.

    Dates are yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss, integers and
    decimals plain digits.  Floats have the fewest digits that tell them apart, as in 12.5 or 3.0, without an
    exponent unless they are too large or small for 38 digits; NaN is null.  Other text is unchanged.
    """
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.substring(c.cast("string"), 1, 19)  # no pass through the session time zone
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        shortest = c.cast("string")
        plain = F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
        whole = shortest.try_cast("decimal(38,18)").cast(data_type) == c
        return F.when(~F.isnan(c), F.when(shortest.contains("E") & whole, plain).otherwise(shortest))
    return c.cast("string")


def stringify_all(df: DataFrame) -> DataFrame:
    """Turn every column into text, keeping nulls null."""
    return df.select(*[as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def split_path_list(c: Column) -> Column:
    """Split comma-separated paths, trim each and drop empty items; duplicates stay."""
    return F.filter(F.transform(F.split(c, ","), strip_ws), lambda p: p != F.lit(""))


def path_base(c: Column) -> Column:
    """File name after the last '/'."""
    return F.substring_index(c, "/", -1)


def path_stem(c: Column) -> Column:
    """File name without its last extension (a leading dot starts no extension)."""
    base = path_base(c)
    return F.when(base.rlike(r"^.+\.[^.]*$"), F.regexp_extract(base, r"^(.+)\.[^.]*$", 1)).otherwise(base)


def default_if_blank(c: Column, default: str) -> Column:
    """``default`` for a null or empty value."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
