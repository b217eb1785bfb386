"""Quality scores and threshold gates that guard later writes.

A score is the percentage of a table's rows that pass every check (no null
in the checked columns), rounded half up to two decimals and null for an
empty table.  A rule compares an asset's score with a threshold by ``<``,
``>`` or ``=`` as exact decimals; a missing score never meets a condition.
A gate lets its guarded write run only when every rule passed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPERATORS = ("<", ">", "=")

RULE_SCHEMA = "rule_id int, asset string, condition string, threshold decimal(5,2)"


class GateFailed(RuntimeError):
    """At least one rule of a gate did not pass; the guarded write did not run."""


def percent_half_up(passing: str, rows: str) -> Column:
    """100 * passing / rows rounded half up to 2 decimals, exactly; null when rows is 0.

    Integer arithmetic on the named columns: (20000 * passing + rows) div (2 * rows) hundredths.
    """
    hundredths = F.expr(f"(20000 * CAST({passing} AS BIGINT) + {rows}) div (2 * {rows})")
    return F.when(F.col(rows) > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def all_present(columns: list[str]) -> Column:
    """True when none of ``columns`` is null (empty strings count as values)."""
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in columns], F.lit(True))


def score(df: DataFrame, asset: str, checked: list[str] | None = None) -> DataFrame:
    """One row (asset, rows, passing, score): share of rows with no null in ``checked`` (all columns if None)."""
    cols = checked or df.columns
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(all_present(cols)).alias("passing")).select(
        F.lit(asset).alias("asset"), F.col("rows").cast("bigint").alias("rows"),
        F.col("passing").cast("bigint").alias("passing"),
        percent_half_up("passing", "rows").alias("score"))


def evaluate_rules(rules: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each rule with its asset's metric and whether its condition is met.

    ``metrics`` has (asset, score).  An unknown operator is an error.
    """
    bad_ops = rules.where(~F.col("condition").isin(*OPERATORS)).select("condition").distinct().limit(5).collect()
    if bad_ops:
        raise ValueError(f"unknown rule operators: {[r['condition'] for r in bad_ops]}")
    m = metrics.select("asset", F.col("score").cast("decimal(5,2)").alias("metric"))
    joined = rules.join(m, "asset", "left")
    met = (F.when(F.col("condition") == "<", F.col("metric") < F.col("threshold"))
           .when(F.col("condition") == ">", F.col("metric") > F.col("threshold"))
           .when(F.col("condition") == "=", F.col("metric") == F.col("threshold")))
    return joined.select(F.col("rule_id").cast("int").alias("rule_id"), "asset", "condition",
                         F.col("threshold").cast("decimal(5,2)").alias("threshold"), "metric",
                         F.coalesce(met, F.lit(False)).alias("condition_met"))


def gate_passed(evaluated: DataFrame) -> bool:
    """True when every rule's condition is met (an empty rule set passes)."""
    row = evaluated.agg(F.coalesce(F.bool_and("condition_met"), F.lit(True)).alias("ok")).first()
    return bool(row["ok"])


def guarded(evaluated: DataFrame, write, on_fail: str = "skip") -> bool:
    """Run ``write()`` only when every rule passed.

    On failure the write does not run; ``on_fail='raise'`` raises
    ``GateFailed`` instead of returning False.
    """
    if gate_passed(evaluated):
        write()
        return True
    if on_fail == "raise":
        raise GateFailed("a quality rule failed; guarded write skipped")
    return False


def rules_frame(spark: SparkSession, rules) -> DataFrame:
    """Rules from (rule_id, asset, condition, threshold) tuples."""
    from decimal import Decimal
    return spark.createDataFrame([(int(i), a, c, Decimal(str(t))) for i, a, c, t in rules], RULE_SCHEMA)
