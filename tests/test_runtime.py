"""Tests for the shared checkpoint directory and parallel job execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stationml.runtime import (
    run_in_parallel,
    scratch_folder,
    get_shared_folder,
    compute_task_count,
    create_work_folder,
)
from tests.building import SimulatedCrash, stop


def make_stub_session(master, cores=1):
    """Return a stub SparkSession with no checkpoint directory configured."""
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    context.getCheckpointDir = lambda: None
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_folder_is_created_under_checkpoint_dir(spark):
    work_dir = Path(create_work_folder(spark, "job"))
    assert work_dir.is_dir() and work_dir.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(SimulatedCrash), scratch_folder(spark, "job") as scratch_dir:
        Path(scratch_dir, "file").touch()
        raise SimulatedCrash
    assert not Path(scratch_dir).exists()


def test_task_count_saturates_cores_then_scales_with_row_count():
    session = make_stub_session("yarn", cores=100)
    task_counts = [
        compute_task_count(session, row_count, least=10, most=1_000)
        for row_count in (0, 25, 10**4, 10**9)
    ]
    assert task_counts == [1, 3, 100, 10**6]


def test_parallel_jobs_preserve_order_and_propagate_errors(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(SimulatedCrash):
        run_in_parallel(spark, stop, range(3))
