from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from topicworks.sources.folder import Folder
from topicworks.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    passes,
    scratch_folder,
    scratch_scope,
)


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = Folder(spark, scratch_folder(spark, "test"))
    with scratch_scope():
        outer_dir = Folder(spark, scratch_folder(spark, "test"))
        with scratch_scope():
            inner_dir = Folder(spark, scratch_folder(spark, "test"))
        assert outer_dir.exists() and not inner_dir.exists()
    assert unscoped_dir.exists() and not outer_dir.exists()


def test_each_iteration_deletes_previous_iteration_files(spark):
    iterations = passes(spark.range(1, 3), lambda df: df.selectExpr("id * 2 AS id"))
    first_iteration_files = [
        Folder(spark, path) for path in next(iterations).inputFiles()
    ]
    assert first_iteration_files and all(
        file.exists() for file in first_iteration_files
    )
    assert collect_sorted_rows(next(iterations)) == [(4,), (8,)]
    assert not any(file.exists() for file in first_iteration_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
