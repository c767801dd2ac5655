"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from topicworks.settings import (
    CACHE_DEFAULTS,
    PARQUET_DEFAULTS,
    with_config_defaults,
    is_local,
)
from topicworks.sources.folder import Folder, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory under `spark.checkpoint.dir` that is deleted when its scope exits."""
    return _new_folder(spark, prefix).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block. Others remain until application exit."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    return _write_and_read_back(rows, _new_folder(rows.sparkSession, "table"))


def passes(
    initial_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Apply `transform` iteratively, yielding each result as a materialized scratch table.

    Advancing the iterator deletes the previous result, so at most two tables exist at a time.
    """
    folder = _new_folder(initial_df.sparkSession, "pass")
    rows = _write_and_read_back(initial_df, folder)
    while True:
        previous_folder = folder
        folder = _new_folder(initial_df.sparkSession, "pass")
        rows = _write_and_read_back(transform(rows), folder)
        previous_folder.discard()
        yield rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lost partitions are recomputed."""
    with with_config_defaults(rows.sparkSession, CACHE_DEFAULTS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def _new_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = TemporaryFolder(Folder(spark, checkpoint_dir), prefix)
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read_back(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    location = f"{folder.location}/rows"
    with with_config_defaults(rows.sparkSession, PARQUET_DEFAULTS):
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
