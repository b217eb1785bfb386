"""The command-line runner lists every folder-level job and writes a result."""

from rowsmith.__main__ import main


def test_runs_a_job(spark, small, tmp_path):
    out = str(tmp_path / "unpaid")
    main(["unpaid_orders", small, "--output", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/customer_orders.parquet").join(
        spark.read.parquet(f"{small}/customer_payments.parquet").select("OrderID").distinct(),
        "OrderID", "left_anti").count()
