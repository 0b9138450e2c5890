"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tablon.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_folder = Path(create_scratch_folder(spark))
    with scratch_scope(spark):
        inner_folder = Path(create_scratch_folder(spark))
        assert inner_folder.is_dir()
    assert outer_folder.is_dir()
    assert not inner_folder.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
