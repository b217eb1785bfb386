"""Plan shape: filters reach the scan, no Python UDFs and no cartesian products in the jobs."""

import pytest

from rowsmith.plans import customer, quality, retail, sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    customer.unpaid_orders, customer.extract_dropout_counts, sales.latest_salesorder_snapshot,
    retail.validate_retail_records, retail.staged_row_counts, quality.orphan_keys_report,
    quality.join_key_skew,
])
def test_no_python_udf_or_cartesian(spark, small, job):
    text = plan_text(job(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_retail_filter_pushed_to_scan(spark, small):
    text = plan_text(retail.validate_retail_records(spark, small))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(customer.unpaid_orders(spark, small))
    assert "ReadSchema: struct<OrderID:string>" in text
