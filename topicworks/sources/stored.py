"""The three storage layouts for job output, all in plain Parquet.

* Versioned table, `version=N/`: each rebuild writes a full snapshot, and readers use the latest.
* Batch log, `batch=N/`: batches are appended, and each batch ID is written only once.
* Merged table: a batch log of changes, periodically compacted into a new version.

Committed data is never overwritten or deleted, so a failed write does not affect readers.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicworks.operators.lookup import narrow_to_keys
from topicworks.settings import COMPACT_EVERY
from topicworks.sources.buckets import BUCKET, commit_by_bucket, bucket_pruning_filter
from topicworks.sources.folder import Folder
from topicworks.sources.scratch import materialize

Schema = StructType | str
Transform = Callable[[DataFrame], DataFrame]

# Compact a merged table once its changes reach this fraction of its size, so compaction cost scales
# with change volume, not table size. Batches count as a minimum size to reflect file open cost.
REWRITE_FRACTION = 0.25
MIN_BATCH_BYTES = 16 << 20


def write_version(rows: DataFrame, location: str) -> DataFrame:
    """Write `rows` as a new version at `location` and return a DataFrame that reads it."""
    folder = Folder(rows.sparkSession, location)
    if folder.numbered("batch") or (folder / "_spark_metadata").exists():
        raise ValueError(
            f"{location} holds appended records, which a rebuild would hide"
        )
    name = f"version={max(folder.numbered('version'), default=0) + 1}"
    folder.commit(name, rows)
    return _read(folder, [name], rows.schema)


def latest_version_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest version, or `location` itself if it is unversioned."""
    versions = Folder(spark, location).numbered("version")
    return f"{location}/version={versions[-1]}" if versions else location


def ensure_append_folder(spark: SparkSession, location: str) -> Folder:
    """Return a directory to append to, creating it if needed."""
    folder = Folder(spark, location)
    if folder.numbered("version"):
        raise ValueError(
            f"{location} holds a rebuild, which would hide appended records"
        )
    return folder.create()


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read the `schema` columns from a Parquet file or directory, batch log or latest version."""
    rows = spark.read.schema(schema).parquet(latest_version_path(spark, location))
    return rows.select(*_to_struct_type(schema).names)


class BatchLog:
    """An append-only directory with exactly-once batch writes, usable as a streaming source."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.folder = ensure_append_folder(spark, location)
        self.schema = _to_struct_type(schema)
        self.partition_by = partition_by

    def batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def batch_ids(self) -> list[int]:
        return self.folder.numbered("batch")

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch. Return False without evaluating `rows` if `batch_id` already exists."""
        batch_df = rows.select(*self.schema.names)
        if self.partition_by:
            # Rebalance to avoid small files and to spread skewed partitions across tasks.
            batch_df = batch_df.hint("rebalance", *self.partition_by)
        return self.folder.commit(f"batch={batch_id}", batch_df, self.partition_by)

    def append_unseen(self, rows: DataFrame, key_columns: Sequence[str]) -> bool:
        """Append the rows whose key is not yet in the log as the next batch."""
        batch_id = self.next_batch_id()
        new_rows = self.unseen(rows, key_columns)
        if batch_id > 0 and new_rows.isEmpty():
            return False
        return self.append(new_rows, batch_id)

    def unseen(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the log.

        The last key column should be an offset, so files outside its range can be skipped.
        """
        if not self.batch_ids():
            return rows
        offset = F.col(key_columns[-1])
        min_offset, max_offset = rows.agg(F.min(offset), F.max(offset)).first()
        existing_keys = (
            self.read()
            .where(offset.between(min_offset, max_offset))
            .select(*key_columns)
        )
        return materialize(rows.join(existing_keys, list(key_columns), "left_anti"))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            return read_table(self.folder.spark, self.folder.location, self.schema)
        return _read(
            self.folder, [f"batch={batch_id}" for batch_id in batch_ids], self.schema
        )


class MergedTable:
    """A merge-on-read table that applies numbered change batches without a rewrite per batch.

    `merge` aggregates rows into table rows, e.g. the sum or latest record per key. It must accept
    its own output, because it runs on each batch and again when batches are read together. If it
    is omitted, the table is the union of all rows. Version N covers every batch with an ID below
    N, and a read combines the latest version with the batches written since.

    If `key` is set, rows are hash-bucketed on that column so `look_up` can skip most unrelated
    data. Batches can also be partitioned by the `files_by` columns, which should have only two or
    three distinct values, so that a filter on one value skips the files of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        merge: Transform | None = None,
        *,
        key: str | None = None,
        files_by: Sequence[str] = (),
    ):
        self._key, self._files_by = key, files_by
        self.changes = BatchLog(spark, f"{location}/changes", schema)
        self._versions = Folder(spark, f"{location}/table")
        self._merge = merge or _identity
        self._compact_every = COMPACT_EVERY.get(spark)

    def apply(
        self, changes: DataFrame, batch_id: int, retain: Transform | None = None
    ) -> bool:
        """Merge a change batch, or return False if already applied. New batch IDs must increase.

        If compaction is triggered, `retain` selects the rows to keep from earlier batches.
        """
        if self.changes.batch(batch_id).exists():
            return False
        version, pending_ids = self._parts()
        if batch_id < max(pending_ids, default=version):
            raise ValueError(
                f"{self.changes.folder.location} is already past batch {batch_id}"
            )
        if self._is_worth_rewriting(version, pending_ids):
            self.compact(retain)
        merged_df = self._merge(changes)
        return self._commit(
            self.changes.folder, f"batch={batch_id}", merged_df, self._files_by
        )

    def compact(self, retain: Transform | None = None) -> None:
        """Compact the table into a new version that supersedes earlier versions and batches."""
        _, pending_ids = self._parts()
        if pending_ids:
            rows = (retain or _identity)(self.read())
            self._commit(self._versions, f"version={pending_ids[-1] + 1}", rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`, as needed for a retry."""
        return self._read_some(before)

    def look_up(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but filtered to the keys in `wanted`, unless there are too many of them."""
        if self._parts(before) == (0, []):
            return self.read(before)
        filter_keys = partial(narrow_to_keys, wanted=wanted, key=self._key)
        return self._read_some(
            before, bucket_pruning_filter(wanted, self._key), filter_keys
        )

    def _read_some(
        self,
        before: int | None,
        bucket_filter: Column | None = None,
        filter_keys: Transform | None = None,
    ) -> DataFrame:
        (version, pending_ids), schema = self._parts(before), self.changes.schema
        batch_dirs = [f"batch={n}" for n in pending_ids]
        rows = _read(
            self.changes.folder,
            batch_dirs,
            schema,
            bucket_filter,
            recursive=bool(self._files_by),
        )
        if version:
            rows = rows.union(
                _read(self._versions, [f"version={version}"], schema, bucket_filter)
            )
        rows = (filter_keys or _identity)(rows)
        if len(pending_ids) + bool(version) > 1:
            rows = self._merge(rows)
        return rows.select(*schema.names)

    def _commit(
        self, folder: Folder, name: str, rows: DataFrame, files_by: Sequence[str] = ()
    ) -> bool:
        rows = rows.select(*self.changes.schema.names)
        if self._key:
            return commit_by_bucket(folder, name, rows, self._key, files_by)
        return folder.commit(name, rows)

    def _is_worth_rewriting(self, version: int, pending_ids: Sequence[int]) -> bool:
        if not pending_ids or len(pending_ids) % self._compact_every:
            return False
        pending_bytes = sum(
            max(self.changes.batch(n).size(), MIN_BATCH_BYTES) for n in pending_ids
        )
        snapshot_bytes = (
            (self._versions / f"version={version}").size() if version else 0
        )
        return pending_bytes >= REWRITE_FRACTION * snapshot_bytes

    def _parts(self, before: int | None = None) -> tuple[int, list[int]]:
        """Return the base version (0 if none) and the IDs of the batches to apply on top of it."""
        upper_bound = float("inf") if before is None else before
        version = max(
            (n for n in self._versions.numbered("version") if n <= upper_bound),
            default=0,
        )
        return version, [
            n for n in self.changes.batch_ids() if version <= n < upper_bound
        ]


def _read(
    folder: Folder,
    names: Sequence[str],
    schema: StructType,
    bucket_filter: Column | None = None,
    recursive: bool = False,
) -> DataFrame:
    if not names:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return folder.spark.range(0).select(*null_columns).where(F.lit(False))
    read_schema = (
        schema
        if bucket_filter is None
        else StructType([*schema]).add(BUCKET, "integer")
    )
    reader = folder.spark.read.options(
        basePath=folder.location, recursiveFileLookup=recursive
    )
    rows = reader.schema(read_schema).parquet(
        *[f"{folder.location}/{name}" for name in names]
    )
    return (rows if bucket_filter is None else rows.where(bucket_filter)).select(
        *schema.names
    )


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _identity(rows: DataFrame) -> DataFrame:
    return rows
