"""Incremental loads from staged gzip CSV files: each file loads once across reruns."""

import gzip
import os

import pytest

from rowsmith.operators.retail import RETAIL_HEADER
from rowsmith.streaming import retail_ingest as S

# Made-up staged retail files.
FILE_A = [RETAIL_HEADER,
          'RS-1,2026-03-01,ST-7,"Mug, 2-pack",Home,3,12.50,37.50,C1,Ann,West',
          'RS-2,2026-02-30,ST-7,Lamp,Home,1,10,10,C2,Bo,East',
          '']
FILE_B = [RETAIL_HEADER, 'RS-3,2026-03-02,ST-8,Desk,Office,2,50,100,C3,Cy,North']


def stage(folder, name, lines):
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")


def test_each_staged_file_loads_once(spark, tmp_path):
    stage_dir, target, ckpt = (str(tmp_path / d) for d in ("stage", "target", "ckpt"))
    os.makedirs(stage_dir)
    stage(stage_dir, "retail_a.csv.gz", FILE_A)
    S.ingest_staged_files(spark, stage_dir, target, ckpt)
    first = S.read_loaded(spark, target).collect()
    assert [(r["stage_file"], r["Record_ID"]) for r in first] == [("retail_a.csv.gz", "RS-1")]
    assert first[0]["Product_Name"] == "Mug, 2-pack"
    stage(stage_dir, "retail_b.csv.gz", FILE_B)
    S.ingest_staged_files(spark, stage_dir, target, ckpt)
    S.ingest_staged_files(spark, stage_dir, target, ckpt)
    rows = sorted(r["Record_ID"] for r in S.read_loaded(spark, target).collect())
    assert rows == ["RS-1", "RS-3"]


def test_a_long_file_is_read_in_pieces_with_exact_line_numbers(spark, tmp_path):
    """Far more lines than one batch holds, beside short files that share its task."""
    stage_dir, out, ckpt = (str(tmp_path / d) for d in ("stage", "out", "ckpt"))
    os.makedirs(stage_dir)
    sizes = {"a.gz": 3, "long.gz": 250_000, "b.gz": 10_000, "empty.gz": 0}
    for name, size in sizes.items():
        with gzip.open(os.path.join(stage_dir, name), "wt", newline="", compresslevel=1) as f:
            f.writelines(f"{name} {i}\r\n" for i in range(1, size + 1))
    for _ in range(2):
        S._run(S.staged_file_stream(spark, stage_dir).writeStream.format("parquet").option("path", out), ckpt)
    rows = spark.read.parquet(out)
    assert rows.where("record != concat(stage_file, ' ', line_no)").count() == 0
    assert {r["stage_file"]: r["count"] for r in rows.groupBy("stage_file").count().collect()} == {n: s for n, s in sizes.items() if s}


def test_line_numbers_of_a_split_file_are_refused(spark, tmp_path):
    os.makedirs(tmp_path / "stage")
    (tmp_path / "stage" / "plain.csv").write_text("some line\n" * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        stream = S.staged_file_stream(spark, str(tmp_path / "stage"), "*.csv").writeStream.format("parquet").option("path", str(tmp_path / "out"))
        with pytest.raises(Exception, match="split file"):
            S._run(stream, str(tmp_path / "ckpt"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
