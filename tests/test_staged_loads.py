"""Staged and direct customer loads: what stops them, and what their audits count."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from rowsmith.functions.text import stringify_all
from rowsmith.operators import load as L
from rowsmith.operators.conform import declared_columns, spark_schema
from rowsmith.plans import customer
from rowsmith.session import run_folder
from rowsmith.sources import targets

NAMES = ["customer_full", "order_payments", "customer_tickets"]


@pytest.mark.parametrize("job", [customer.staged_load, customer.direct_load])
@pytest.mark.parametrize("name", NAMES)
def test_an_extract_that_fails_only_when_run_stops_before_staging(spark, small, monkeypatch, job, name):
    run = run_folder(spark, "staged_loads")
    compiled = customer.run_extract

    def broken(*args):
        found = compiled(*args)
        first = found.columns[0]
        return found.selectExpr(f"cast(concat('not a number', `{first}`) as int) as `{first}`", *[f"`{c}`" for c in found.columns[1:]])

    monkeypatch.setattr(customer, "run_extract", broken)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        job(spark, small, name, run)
    assert not targets.path_exists(spark, run)


@pytest.mark.parametrize("name", NAMES)
def test_a_lost_staged_file_stops_the_load(spark, small, monkeypatch, name):
    run = run_folder(spark, "staged_loads")
    stage = L.stage_extract

    def lossy(*args):
        folder = stage(*args)
        os.remove(glob.glob(f"{folder.removeprefix('file:')}/part-*")[0])
        return folder

    monkeypatch.setattr(L, "stage_extract", lossy)
    with pytest.raises(L.StrictLoadError, match="rows were extracted, but .* staged; nothing loaded"):
        customer.staged_load(spark, small, name, run)
    assert targets.count_rows(spark, f"{run}/target/{name}") == 0


def test_the_audit_counts_each_step(spark, small):
    run = run_folder(spark, "staged_loads")
    audit, target = customer.staged_load(spark, small, "order_payments", run)
    n = customer.order_payments(spark, small).count()
    assert (audit.rows_extracted, audit.rows_staged, audit.rows_read, audit.rows_loaded, audit.rows_after) == (n,) * 5
    published = spark.read.parquet(f"{run}/audit/order_payments").first()
    assert published["rows_staged"] == n == targets.count_rows(spark, target)


def test_an_audit_with_a_missing_step_fails():
    with pytest.raises(RuntimeError, match="staged 2"):
        L.LoadAudit(0, 3, 3, 0, 3, rows_extracted=3, rows_staged=2).check()


@pytest.mark.parametrize("fields", ["1", "1,2,3"])
def test_a_record_with_the_wrong_number_of_fields_stops_a_strict_load(spark, tmp_path, fields):
    specs = declared_columns([("a", "INT"), ("b", "INT")])
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "part.csv").write_text(f"a,b\n1,2\n{fields}\n")
    target = str(tmp_path / "target")
    with pytest.raises(L.StrictLoadError, match="too few or too many fields"):
        L.strict_append(spark, L.read_staged(spark, str(tmp_path / "stage"), specs), specs, target)
    assert targets.count_rows(spark, target) == 0 and targets.read_target(spark, target).schema == spark_schema(specs)


def test_values_as_text(spark):
    df = spark.createDataFrame([(12.5, 0.1, 7, dt.date(2024, 2, 3), " a "), (float("nan"), 3.0, None, None, ""), (1.5e-5, 2.5e10, -5, None, None)],
                               "d double, f double, i int, day date, s string")
    assert list(map(tuple, stringify_all(df).collect())) == [
        ("12.5", "0.1", "7", "2024-02-03", " a "), (None, "3.0", None, None, ""), ("0.000015", "25000000000.0", "-5", None, None)]
    assert stringify_all(spark.sql("select cast(12.5 as float) a, cast('NaN' as float) b, cast(0.1 as float) c")).first() == ("12.5", None, "0.1")
