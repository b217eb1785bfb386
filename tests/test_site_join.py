"""Tickets and route records of one site, which make many more rows than they are."""

from rowsmith.operators.skew import many_to_many_join


def test_many_small_keys_share_tasks(spark):
    rows = spark.range(400).selectExpr("id as l", "id")
    joined = many_to_many_join(rows, rows.withColumnRenamed("l", "r"), "l", "r")
    assert joined.count() == 400
    assert joined.rdd.getNumPartitions() <= 8
