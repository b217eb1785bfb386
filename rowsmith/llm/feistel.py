"""Keyed permutations of whole numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ROUNDS = 8


def permute(high: Column, low: Column, highs: Column, lows: Column, *key: Column) -> tuple[Column, Column]:
    """Permute the pairs (high, low) with 0 <= high < highs and 0 <= low < lows.

    Each round adds a keyed hash of one half to the other, modulo that half's range, so every
    round, and the whole, can be undone: distinct pairs stay distinct and in range.
    """
    def step(pair: Column, turn: Column) -> Column:
        h, l = pair["h"], pair["l"]
        return F.when(turn % 2 == 0, F.struct(F.pmod(h + F.pmod(F.xxhash64(*key, turn, l), highs), highs).alias("h"), l.alias("l"))) \
            .otherwise(F.struct(h.alias("h"), F.pmod(l + F.pmod(F.xxhash64(*key, turn, h), lows), lows).alias("l")))

    start = F.struct(high.cast("long").alias("h"), low.cast("long").alias("l"))
    end = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step)
    return end["h"], end["l"]


def permute_number(number: Column, size: Column, *key: Column, walk: int = 64) -> Column:
    """Permute 0 .. size-1.

    The numbers are laid out as a nearly square grid of at least ``size`` cells.  A result beyond
    ``size`` is permuted again until it falls inside.  Fewer cells than a grid side lie outside, so
    64 steps always suffice up to 4,096 numbers; beyond that the chance to need more is below 1e-100.
    """
    side = F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("long")
    rows = F.greatest(F.ceil(size / side), F.lit(1)).cast("long")

    def once(x: Column) -> Column:
        high, low = permute((x / side).cast("long"), x % side, rows, side, *key)
        return high * side + low

    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), once(number),
                       lambda x, _: F.when(x < size, x).otherwise(once(x)))
