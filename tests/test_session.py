"""The shared work folder: taken from the session when set, made locally only in local mode."""

from streamtally.session import checkpoint_root, work_folder


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/")) and a != b
