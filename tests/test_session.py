"""Work folders live under the shared checkpoint folder the session names."""

from curato.session import checkpoint_root, new_work_dir


def test_work_dirs_are_unique_and_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(f"{root}/curato-work/x-") and b.startswith(f"{root}/curato-work/x-")
