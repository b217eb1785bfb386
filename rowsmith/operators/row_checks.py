"""Check every row of linked tables for nulls, unknown references and values outside the allowed ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a column may hold: a tuple of texts, a range of numbers (both ends included), or a pattern for the whole text.
Allowed = tuple[str, ...] | range | str


def is_allowed(value: Column, allowed: Allowed) -> Column:
    if isinstance(allowed, range):
        return value.between(allowed.start, allowed.stop)
    return value.rlike(rf"^(?:{allowed})\z") if isinstance(allowed, str) else value.isin(*allowed)


def unknown_references(rows: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``column`` that are no key of ``parents``, as ``column``.

    Each value is looked up once, however many rows hold it.  Unknown ones are few in most tables, so joining them
    back to the rows is cheap.
    """
    used = rows.where(F.col(column).isNotNull()).select(column).distinct()
    return used.join(parents.select(F.col(key).alias(column)), column, "left_anti")


def failing_rows(rows: DataFrame, allowed: Mapping[str, Allowed], parents: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """The rows that fail a check, with all their columns and ``failures``, one reason per failing column in column order.

    A reason is ``<column>:null``, ``<column>:reference`` for a value that is no key of the column's table in ``parents``
    (column -> table and its key), or ``<column>:value`` for one that isn't ``allowed``.  Texts compare exactly, and an
    empty text isn't null.  Repeated rows fail each.
    """
    found, unknown = rows, {}
    for column, (table, key) in parents.items():
        unknown[column] = f"_unknown_{column}"
        missing = unknown_references(rows, column, table, key).withColumn(unknown[column], F.lit(True))
        found = found.join(missing, column, "left")

    def failure(column: str) -> Column:
        value = F.col(f"`{column}`")
        reason = F.when(value.isNull(), "null")
        if column in unknown:
            reason = reason.when(F.col(unknown[column]), "reference")
        if column in allowed:
            reason = reason.when(~is_allowed(value, allowed[column]), "value")
        return F.concat(F.lit(f"{column}:"), reason)  # null unless it fails

    failures = F.array_compact(F.array(*[failure(column) for column in rows.columns]))
    return found.select(*[F.col(f"`{column}`") for column in rows.columns], failures.alias("failures")).where(F.size("failures") > 0)
