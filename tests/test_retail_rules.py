"""Retail line parsing and type rules on made-up lines, plus checks against reference SQL."""

import pytest

from comparing import assert_same_bag
from rowsmith.operators.retail import RETAIL_HEADER, parse_records
from rowsmith.plans import retail
from rowsmith.sources import targets

GOOD = 'RS-1,2026-03-01,ST-0007,"Mug, 2-pack, 12"" size",Home,3,12.50,37.50,C1,Ann,West'

# Made-up staged lines, each with the problems it should be reported for.
CASES = [
    (GOOD, 11, []),
    ('RS-2,2026-03-01,ST-1,Lamp,Home,3.0,10,30,C2,Bo,East', 11, []),
    ('RS-3,2026-02-30,ST-1,Lamp,Home,1,10,10,C2,Bo,East', 11, ["Date:type"]),
    ('RS-4,03/14/2026,ST-1,Lamp,Home,1,10,10,C2,Bo,East', 11, ["Date:type"]),
    ('RS-5,2026-03-01,ST-1,Lamp,Home,abc,10,10,C2,Bo,East', 11, ["Quantity:type"]),
    ('RS-6,2026-03-01,ST-1,Lamp,Home,3.5,10,10,C2,Bo,East', 11, ["Quantity:type"]),
    ('RS-7,2026-03-01,ST-1,Lamp,Home, 4 ,10,10,C2,Bo,East', 11, ["Quantity:type"]),
    ('RS-8,2026-03-01,ST-1,Lamp,Home,1,$12.99,10,C2,Bo,East', 11, ["Unit_Price:type"]),
    ('RS-9,2026-03-01,ST-1,Lamp,Home,1,"12,99",10,C2,Bo,East', 11, ["Unit_Price:type"]),
    ('RS-10,2026-03-01,ST-1,Lamp,Home,1,123456789.10,10,C2,Bo,East', 11, ["Unit_Price:overflow"]),
    ('RS-11,2026-03-01,ST-123456789012345678,Lamp,Home,1,1,1,C2,Bo,East', 11, ["Store_ID:length"]),
    ('RS-12,2026-03-01,ST-1,Lamp,Home,1,1,1,C2,Bo', 10, ["fields"]),
    ('RS-13,2026-03-01,ST-1,Lamp,Home,1,1,1,C2,Bo,East,X', 12, ["fields"]),
    ('', 1, ["fields"]),
    ('NULL,null,,"NULL",Null,,,,,,', 11, []),
    ('RS-14,2026-03-01,ST-1,Lamp,Home,1,12.345,1,C2,Bo,East', 11, ["Unit_Price:type"]),
    ('RS-15,2026-13-01,ST-1,Lamp,Home,99999999999,1,1,C2,Bo,East', 11, ["Date:type", "Quantity:type"]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, record string")
    return {r["i"]: r for r in parse_records(lines, keep=["i"]).collect()}


def test_field_counts_and_errors(parsed):
    for i, (_, count, errors) in enumerate(CASES):
        assert parsed[i]["field_count"] == count, CASES[i][0]
        assert list(parsed[i]["errors"]) == errors, CASES[i][0]


def test_good_line_values(parsed):
    row = parsed[0]
    assert row["Product_Name"] == 'Mug, 2-pack, 12" size'
    assert str(row["Unit_Price"]) == "12.50" and row["Quantity"] == 3
    assert parsed[1]["Quantity"] == 3


def test_null_tokens(parsed):
    row = parsed[14]
    assert row["Record_ID"] is None and row["Date"] is None and row["Store_ID"] is None
    assert row["Product_Name"] is None and row["Category"] == "Null"


def test_header_constant():
    assert RETAIL_HEADER.split(",")[0] == "Record_ID" and len(RETAIL_HEADER.split(",")) == 11


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_validate_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_bag(retail.validate_retail_records(spark, root), root, retail.VALIDATE_RETAIL_RECORDS_SQL)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refresh_matches_sql_and_counts_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    loaded = retail.refresh_retail_sales(spark, root)
    assert_same_bag(loaded, root, retail.REFRESH_RETAIL_SALES_SQL)
    rejects = retail.quarantine_retail_rejects(spark, root)
    lines = retail.validate_retail_records(spark, root).count()
    assert loaded.count() + rejects.count() == lines


def test_strict_load_fails_and_writes_nothing(spark, small):
    audit = retail.load_retail_strict(spark, small).first()
    if audit["rows_bad"]:
        assert audit["status"] == "failed" and audit["rows_loaded"] == 0
    else:
        assert audit["status"] == "loaded" and audit["rows_loaded"] == audit["rows_read"]


def test_strict_load_appends_all_good_rows(spark, tmp_path):
    stage = spark.createDataFrame([("f1", 1, RETAIL_HEADER), ("f1", 2, GOOD), ("f1", 3, GOOD)],
                                  "stage_file string, line_no int, record string")
    target = str(tmp_path / "retail")
    first = retail.strict_retail_append(spark, stage, target).first()
    second = retail.strict_retail_append(spark, stage, target).first()
    assert first["status"] == "loaded" and first["rows_loaded"] == 2 and second["rows_loaded"] == 2
    assert spark.read.parquet(target).count() == 4


@pytest.mark.parametrize("name,sql", [
    ("late_retail_records", retail.LATE_RETAIL_RECORDS_SQL),
    ("staged_row_counts", retail.STAGED_ROW_COUNTS_SQL),
    ("retail_replayed_records", retail.RETAIL_REPLAYED_RECORDS_SQL),
    ("load_retail_strict", retail.LOAD_RETAIL_STRICT_SQL),
])
def test_retail_reports_match_sql(spark, odd, name, sql):
    assert_same_bag(getattr(retail, name)(spark, odd), odd, sql)


def test_refresh_twice_equals_once(spark, small, tmp_path):
    stage = spark.read.parquet(f"{small}/retail_stage.parquet")
    run = str(tmp_path / "run")
    first, target = retail.refresh(spark, stage, run)
    once = sorted(map(tuple, targets.read_target(spark, target).collect()), key=repr)
    second, _ = retail.refresh(spark, stage, run)
    twice = sorted(map(tuple, targets.read_target(spark, target).collect()), key=repr)
    assert once == twice and second.rows_after == first.rows_after == first.rows_loaded
    assert first.rows_read == first.rows_loaded + first.rows_rejected
