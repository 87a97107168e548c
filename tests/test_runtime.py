import time
from types import SimpleNamespace

import pytest

from kerbwatt import runtime
from kerbwatt.sources.filesystem import exists


def test_intermediate_results_are_staged_in_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in runtime.stage(spark.range(3)).inputFiles()
    )
    assert runtime.scratch_folder(spark) != runtime.scratch_folder(spark)


def test_cleanup_removes_only_files_staged_inside_context(spark):
    outer_df = runtime.stage(spark.range(3))
    with runtime.short_lived_stages(spark):
        (inner_df,) = runtime.run_concurrently(spark, lambda: runtime.stage(outer_df))
        files = inner_df.inputFiles()
    assert files and not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
