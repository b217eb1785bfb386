"""Column types for tables that arrive as text without a declared schema.

A type fits a value only if it writes the value exactly as it stands, so codes such as ``00501``, ``+5`` or ``1e3``
stay text.  One aggregate over all values tells which types each column needs; no sample decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The kinds of values, as bits, so that a column's kinds add up to a set.
INT, BIGINT, DECIMAL, DATE, TEXT = 1, 2, 4, 8, 16

MOST_DIGITS = 38


@dataclass(frozen=True)
class InferredColumn:
    name: str
    data_type: str
    rows: int
    filled: int


def blank_to_null(df: DataFrame) -> DataFrame:
    """Null in place of every empty text; other columns and values stay."""
    return df.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) if kind == "string" else F.col(f"`{name}`")
                       for name, kind in df.dtypes])


def value_kind(value: Column) -> Column:
    """The narrowest kind that writes ``value`` back unchanged; null for null.

    Patterns decide the form, so only texts that can be numbers or dates are cast: a failing cast is far slower.
    """
    number = value.try_cast("bigint")
    return (F.when(value.isNull(), None)
            .when(value.rlike(r"^(0|-?[1-9][0-9]{0,18})\z"), F.when(number == number.try_cast("int"), INT).when(number.isNotNull(), BIGINT).otherwise(TEXT))
            .when(value.rlike(r"^-?(0|[1-9][0-9]*)\.[0-9]+\z") & ~value.rlike(r"^-0\.0+\z"), DECIMAL)
            .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull(), DATE).otherwise(TEXT))


def merged_type(kinds: int | None, fewest_decimals: int | None, most_decimals: int | None, most_whole: int | None) -> str:
    """The first type that holds every kind of value in a column; text if there is none or no value."""
    if kinds in (INT, BIGINT, INT | BIGINT):
        return "int" if kinds == INT else "bigint"
    if kinds == DECIMAL and fewest_decimals == most_decimals and most_whole + most_decimals <= MOST_DIGITS:
        return f"decimal({most_whole + most_decimals},{most_decimals})"
    return "date" if kinds == DATE else "string"


def infer_columns(text: DataFrame) -> list[InferredColumn]:
    """The narrowest lossless type of each column of an all-text table, with its rows and non-empty values.

    Every value becomes a row of its column's number, so the aggregate has one small group per column whatever the
    table's width, and only those groups leave the tasks.
    """
    values = text.select(F.posexplode(F.array(*[F.nullif(F.col(f"`{name}`"), F.lit("")) for name in text.columns])).alias("place", "value"))
    kind = F.col("kind")
    # As a generated row the kind is found once; the aggregate doesn't repeat it for each of its functions.
    facts = values.select("place", "value", F.explode(F.array(value_kind(F.col("value")))).alias("kind"))
    decimals = F.when(kind == DECIMAL, F.length(F.substring_index("value", ".", -1)))
    whole = F.when(kind == DECIMAL, F.length(F.ltrim(F.substring_index("value", ".", 1), F.lit("-"))))
    found = facts.groupBy("place").agg(F.count("*"), F.count("value"), F.bit_or("kind"), F.min(decimals), F.max(decimals), F.max(whole))
    by_place = {place: rest for place, *rest in found.collect()}  # one row per column
    result = []
    for place, name in enumerate(text.columns):
        rows, filled, *needs = by_place.get(place, (0, 0, None, None, None, None))
        result.append(InferredColumn(name, merged_type(*needs), rows, filled))
    return result


def with_types(text: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """The all-text table in its inferred types; empty text becomes null."""
    return text.select(*[F.nullif(F.col(f"`{c.name}`"), F.lit("")).cast(c.data_type).alias(c.name) for c in columns])
