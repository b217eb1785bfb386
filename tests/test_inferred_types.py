"""Types found in CSV files that come without a schema, against a plain reading of the rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from rowsmith.functions.text import stringify_all
from rowsmith.operators.infer import infer_columns
from rowsmith.plans.inferred import UNTYPED_TABLES, load_csv_inferred, load_untyped
from rowsmith.session import run_folder
from rowsmith.sources import csv_stage, targets


def plain_type(values: list[str]) -> str:
    """The first type that fits all of ``values``, value by value."""
    def is_date(v: str) -> bool:
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)) and dt.date.fromisoformat(v) is not None
        except ValueError:
            return False

    if not values:
        return "string"
    for name, size in (("int", 31), ("bigint", 63)):
        if all(re.fullmatch(r"0|-?[1-9][0-9]*", v) and -2 ** size <= int(v) < 2 ** size for v in values):
            return name
    if all(re.fullmatch(r"-?(0|[1-9][0-9]*)\.[0-9]+", v) and not re.fullmatch(r"-0\.0+", v) for v in values):
        parts = [v.lstrip("-").split(".") for v in values]
        scales, whole = {len(p[1]) for p in parts}, max(len(p[0]) for p in parts)
        if len(scales) == 1 and whole + min(scales) <= 38:
            return f"decimal({whole + min(scales)},{min(scales)})"
    return "date" if all(map(is_date, values)) else "string"


@pytest.mark.parametrize("values,want", [
    (["0", "-5", "2147483647"], "int"), (["1", "2147483648"], "bigint"), (["9223372036854775808"], "string"),
    (["00501", "1"], "string"), (["+5"], "string"), (["-0"], "string"), (["1e3"], "string"), ([" 4"], "string"), (["4\n"], "string"),
    (["0.50", "-12.00"], "decimal(4,2)"), (["0.5", "0.50"], "string"), (["1", "0.50"], "string"), (["-0.00", "1.00"], "string"),
    (["01.5"], "string"), ([".5"], "string"), (["5."], "string"), (["9" * 36 + ".12"], "decimal(38,2)"), (["9" * 37 + ".12"], "string"),
    (["2024-02-29", "0001-01-01"], "date"), (["2023-02-29"], "string"), (["2024-2-9"], "string"), (["2024-01-01", "5"], "string"),
    (["2024-01-01 "], "string"), ([None, ""], "string"), ([None, "7", ""], "int"), (["true"], "string"), (["NaN"], "string"), (["٣"], "string"),
])
def test_type_of_a_column(spark, values, want):
    found, = infer_columns(spark.createDataFrame([(v,) for v in values], "a string"))
    filled = [v for v in values if v]
    assert (found.data_type, found.rows, found.filled) == (want, len(values), len(filled)) and plain_type(filled) == want


def test_typed_table_written_back_gives_the_staged_text(spark):
    rows = [("00501", "5", "1.20", "2024-01-31", "a \"b\", c\r\nd"), (None, None, "-3.00", None, " "), ("7", "-9", None, "1999-12-31", "é")] * 50
    run = run_folder(spark, "inferred_types")
    csv_stage.write_csv(spark.createDataFrame(rows, "`zip code` string, n string, price string, day string, note string").repartition(3), f"{run}/in")
    columns = load_untyped(spark, f"{run}/in", f"{run}/out")
    assert [c.data_type for c in columns] == ["string", "int", "decimal(3,2)", "date", "string"] and columns[0].name == "zip code"
    key = str
    assert sorted(map(tuple, stringify_all(targets.read_target(spark, f"{run}/out")).collect()), key=key) == sorted(rows, key=key)


def test_files_with_a_header_only(spark):
    run = run_folder(spark, "inferred_types")
    csv_stage.write_csv(spark.createDataFrame([], "a int, b string"), f"{run}/in")
    columns = load_untyped(spark, f"{run}/in", f"{run}/out")
    assert [(c.name, c.data_type, c.rows, c.filled) for c in columns] == [("a", "string", 0, 0), ("b", "string", 0, 0)]
    assert targets.count_rows(spark, f"{run}/out") == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_all_tables(spark, folder, request):
    folder, want = request.getfixturevalue(folder), []
    for table in UNTYPED_TABLES:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        text = stringify_all(df).collect()
        for place, name in enumerate(df.columns):
            values = [r[place] for r in text if r[place]]
            want.append((table, name, place + 1, plain_type(values), len(text), len(values)))
    assert list(map(tuple, load_csv_inferred(spark, folder).collect())) == want
