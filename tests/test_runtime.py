"""Tests for the scratch directory, checkpoints and scoped session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from ranksmith.errors import ConfigurationError
from ranksmith.runtime.limits import choose_num_partitions
from ranksmith.runtime.locations import ManagedDirectory, get_checkpoint_dirs
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    checkpoint,
    clears_checkpoints,
    measure,
    new_scratch_path,
    get_shared_dir,
)
from ranksmith.runtime.session import session_settings
from tests.support import frame


def make_session_without_checkpoint_dir(master, recorded_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_checkpoint_dir("yarn", []))


def test_local_session_falls_back_to_temp_dir():
    recorded_dirs = []
    assert recorded_dirs == [
        get_shared_dir(make_session_without_checkpoint_dir("local[2]", recorded_dirs))
    ]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    paths = {new_scratch_path(spark, "x"), new_scratch_path(spark, "x")}
    assert len(paths) == 2 and all(get_shared_dir(spark) in path for path in paths)


def test_measure_returns_row_count_size_and_totals(spark):
    rows = [("é" * 500, [1.0] * 100, ["x" * 300]), (None, None, None)]
    measured = measure(
        frame(spark, "a string, `b c` array<double>, d array<string>", rows),
        filled=count("a"),
    )
    assert (measured.rows, measured.totals) == (2, {"filled": 1})
    assert measured.size > 1000 + 800 + 300


def test_iteration_checkpoints_delete_old_files_and_keep_size_estimates_stable(spark):
    checkpoint_root = Path(
        get_checkpoint_dirs(checkpoint(spark.range(1)))[0].removeprefix("file:")
    ).parent
    existing_dirs = set(checkpoint_root.iterdir())
    checkpoints = IterationCheckpoints()
    state_df = spark.range(3)
    size_estimates = set()
    for _ in range(4):
        state_df = checkpoints.save(state_df.join(state_df, "id")).frame
        size_estimates.add(
            str(state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    assert state_df.count() == 3
    assert len(set(checkpoint_root.iterdir()) - existing_dirs) == 2
    assert len(size_estimates) == 1


def test_new_managed_directory_does_not_reuse_existing_path(spark, tmp_path):
    (tmp_path / "data").mkdir()
    ManagedDirectory.new(spark, str(tmp_path / "data")).remove()
    assert (tmp_path / "data").exists()


def test_job_clears_intermediate_checkpoints_but_keeps_input_and_result(spark):
    input_df = checkpoint(spark.range(3))
    created_dfs = []

    @clears_checkpoints
    def job(fails):
        created_dfs.append(checkpoint(input_df))
        created_dfs.append(
            IterationCheckpoints().save(created_dfs[-1].filter("id > 0")).frame
        )
        if fails:
            raise ZeroDivisionError
        return created_dfs[-1].union(input_df)

    assert job(fails=False).count() == 5
    with pytest.raises(ZeroDivisionError):
        job(fails=True)
    checkpoint_dirs = [
        Path(get_checkpoint_dirs(df)[0].removeprefix("file:"))
        for df in (input_df, *created_dfs)
    ]
    assert [path.exists() for path in checkpoint_dirs] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_session_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    settings = {"spark.sql.shuffle.partitions": 3, "new.key": True}
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_partition_count_scales_with_row_count(spark):
    assert [
        choose_num_partitions(spark, num_rows) for num_rows in (0, 100, 4 * 10**10)
    ] == [1, 1, 10_000]
