"""Full refreshes of load targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.load import skip_bad_load
from rowsmith.operators.retail import RETAIL_SPECS, parse_records
from rowsmith.session import run_folder
from rowsmith.sources import targets


@pytest.fixture
def target(spark) -> str:
    return f"{run_folder(spark, 'targets')}/target"


def ids(spark, path: str) -> list[int]:
    return sorted(r["id"] for r in targets.read_target(spark, path).collect())


def failing(spark, rows: int = 1000):
    """Rows of which the last can't be made, so that a write has already written others."""
    return spark.range(0, rows, 1, 4).select(F.when(F.col("id") == rows - 1, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id"))


def test_old_rows_stay_readable_when_a_refresh_fails(spark, target):
    targets.replace(spark.range(3), target)
    with pytest.raises(Exception, match="made to fail"):
        targets.replace(failing(spark), target)
    assert ids(spark, target) == [0, 1, 2] and targets.count_rows(spark, target) == 3
    targets.replace(spark.range(5, 7), target)
    assert ids(spark, target) == [5, 6]


def test_a_table_made_by_appends_survives_a_failed_refresh_too(spark, target):
    targets.ensure_table(spark, target, spark.range(1).schema)
    targets.append(spark.range(4), target)
    with pytest.raises(Exception, match="made to fail"):
        targets.replace(failing(spark), target)
    assert ids(spark, target) == [0, 1, 2, 3]
    targets.append(spark.range(4, 5), target)
    assert targets.count_rows(spark, target) == 5


def test_appends_follow_a_refresh(spark, target):
    targets.replace(spark.range(2), target)
    targets.append(spark.range(8, 9), target)
    assert not targets.ensure_table(spark, target, spark.range(1).schema)
    targets.append_existing_by_name(spark, spark.range(9, 10), target)
    assert ids(spark, target) == [0, 1, 8, 9]


def test_a_table_can_be_replaced_by_its_own_rows(spark, target):
    targets.replace(spark.range(6), target)
    before = targets.read_target(spark, target)
    targets.replace(before.where("id % 2 = 0"), target)
    assert ids(spark, target) == [0, 2, 4] and before.count() == 6


def test_a_refresh_that_began_later_wins(spark, target):
    late = targets.begin_version(spark, target)
    targets.replace(spark.range(3), target)
    spark.range(1).write.parquet(targets.version_folder(target, late))
    targets.finish_version(spark, target, late)
    assert ids(spark, target) == [0, 1, 2]


def test_a_failed_load_keeps_the_loaded_table(spark, target):
    lines = spark.createDataFrame([("r1,2024-01-01,s,p,c,1,2.00,2.00,u,v,w",)], "record string")
    load = lambda rows: skip_bad_load(spark, parse_records(rows).withColumnRenamed("errors", "_errors"), RETAIL_SPECS, target, mode="overwrite")
    assert load(lines).rows_after == 1
    broken = failing(spark).select(F.concat(F.lit("r,2024-01-01,s,p,c,1,2.00,2.00,u,v,"), "id").alias("record"))
    with pytest.raises(Exception, match="made to fail"):
        load(broken)
    assert [r["Record_ID"] for r in targets.read_target(spark, target).collect()] == ["r1"]
