"""Deterministic pseudo-random draws from row ids.

Every draw is a hash of (seed, table, column, row id), so a generated row
depends only on its id and the parameters: the same rows come out however
the work is partitioned, and a task retry reproduces them exactly.
``rand(seed)`` would not, since it depends on partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, table: str, column: str, row_id: Column) -> Column:
    """A non-negative 62-bit integer drawn from the row id."""
    tag = F.lit(f"{seed}:{table}:{column}")
    digest = F.md5(F.concat_ws(":", tag, row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def draw_int(seed: int, table: str, column: str, row_id: Column, low: int, high: int) -> Column:
    """Uniform integer in [low, high]."""
    return (F.lit(low) + F.pmod(draw(seed, table, column, row_id), F.lit(high - low + 1))).cast("int")


def draw_index(seed: int, table: str, column: str, row_id: Column, size) -> Column:
    """Uniform index in [0, size); ``size`` may be a column or a number."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    return F.pmod(draw(seed, table, column, row_id), size_col.cast("bigint"))


def draw_cents(seed: int, table: str, column: str, row_id: Column, low: float, high: float,
               precision: int = 12) -> Column:
    """Uniform money amount with two decimals in [low, high]."""
    cents = draw_int(seed, table, column, row_id, int(round(low * 100)), int(round(high * 100)))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def pick(seed: int, table: str, column: str, row_id: Column, choices) -> Column:
    """One of ``choices`` (a short list of constants), uniformly."""
    arr = F.array(*[F.lit(c) for c in choices])
    return F.element_at(arr, (draw_index(seed, table, column, row_id, len(choices)) + 1).cast("int"))


def uuid_text(seed: int, table: str, row_id: Column) -> Column:
    """A lower-case version-4-shaped UUID text unique per (seed, table, id)."""
    h = F.md5(F.concat_ws(":", F.lit(f"{seed}:{table}:key"), row_id.cast("string")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))
