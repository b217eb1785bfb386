"""Record lists salvaged from free text."""

from rowsmith.plans import responses

# Made-up generator responses.
TEXTS = [
    (1, '[{"a": 1}, {"a": 2}]', "parsed", 2),
    (2, '  [] \n', "parsed", 0),
    (3, 'Here you go: [{"a": 1}] enjoy', "parsed", 1),
    (4, '[{"a": 1}', "rejected", 0),
    (5, "no list here", "rejected", 0),
    (6, None, "rejected", 0),
    (7, '[1] [2]', "rejected", 0),
    (8, "['single quotes']", "rejected", 0),
    (9, '{"a": 1}', "rejected", 0),
    (10, 'see [1, 2] and [3]', "rejected", 0),
    (11, '[{"a": 1, "a": 2}]', "parsed", 1),
]


def test_statuses_and_counts(spark, tmp_path):
    df = spark.createDataFrame([(i, t) for i, t, _, _ in TEXTS], "id int, text string")
    out = {r["id"]: (r["status"], r["records"]) for r in responses.salvage(spark, df, str(tmp_path / "rej")).collect()}
    assert out == {i: (s, n) for i, _, s, n in TEXTS}
    rejected = {r["id"] for r in spark.read.parquet(str(tmp_path / "rej")).collect()}
    assert rejected == {i for i, _, s, _ in TEXTS if s == "rejected"}


def test_records_exploded(spark):
    df = spark.createDataFrame([(1, 'x [{"a": 1}, {"b": [2]}] y')], "id int, text string")
    rows = responses.salvaged_records(df).orderBy("pos").collect()
    assert [r["record"] for r in rows] == ['{"a":1}', '{"b":[2]}']
