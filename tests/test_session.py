"""The work folder comes from the session's checkpoint setting; every run gets a fresh folder."""

from rowsmith.session import run_folder, work_root


def test_work_root_follows_session(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/").startswith(root) or root.startswith(configured.rstrip("/"))


def test_run_folders_are_fresh(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/")
