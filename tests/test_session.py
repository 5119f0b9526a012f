"""The shared checkpoint folder stays put however often jobs ask for it."""

from meterflow.session import checkpoint_root, new_work_dir


def test_checkpoint_root_does_not_nest_folders(spark):
    before = spark.sparkContext.getCheckpointDir()
    roots = {checkpoint_root(spark) for _ in range(3)}
    assert len(roots) == 1
    assert spark.sparkContext.getCheckpointDir() == before


def test_work_dirs_are_fresh_per_run(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))
