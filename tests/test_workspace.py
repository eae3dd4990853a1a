from polarity import workspace


def test_input_keys_are_stable_and_distinct():
    assert workspace.input_key("/data/a") == workspace.input_key("/data/a")
    assert workspace.input_key("/data/a") != workspace.input_key("/data/b")


def test_work_paths_outlive_the_session(spark):
    path = workspace.work_path(spark, "models", "k", "m")
    root = spark.conf.get("spark.checkpoint.dir", None) or workspace.shared_dir(spark)
    assert path == root.rstrip("/") + "/polarity/models/k/m"
