"""Tuning settings, read from the Spark session so they can be set with `--conf`."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session config."""

    name: str
    default: int | None = None

    def get(self, spark: SparkSession) -> int | None:
        value = spark.conf.get(self.name, None)
        return self.default if value is None else int(value)


# Skewed keys with more rows than this are split into segments of roughly this size.
SEGMENT_ROWS = Setting("spark.topicworks.segmentRows", 50_000)
# Maximum measured size, in bytes, of a lookup table that is broadcast.
BROADCAST_BYTES = Setting("spark.topicworks.broadcastBytes", 32 << 20)
# Minimum number of change batches a stored table accumulates before compaction.
COMPACT_EVERY = Setting("spark.topicworks.compactEvery", 16)
# Maximum input per micro-batch from each directory or Kafka topic. Unlimited if unset.
FILES_PER_BATCH = Setting("spark.topicworks.filesPerBatch")
RECORDS_PER_BATCH = Setting("spark.topicworks.recordsPerBatch")
# How long, in wall-clock seconds, an idle partition can hold back the job watermark.
IDLE_SECONDS = Setting("spark.topicworks.idleSeconds", 3600)

# Defaults for new sessions. Jobs run the same short query plans in every micro-batch, and these
# settings let Spark reuse the generated code instead of recompiling it each time.
SESSION_DEFAULTS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Spark's default INT96 Parquet timestamps have no statistics, so time filters cannot skip files.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
KEYED_TABLE_DEFAULTS = {
    # Keep row groups small, since a key lookup reads at least one whole row group.
    "parquet.block.size": 4 << 20,
    # Concurrent writers let a task write a few partitions without sorting by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": 4,
}
# Cached data is short-lived, so compression costs more than it saves.
CACHE_DEFAULTS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
# Keep streaming state on disk in RocksDB and upload only its changelog at each checkpoint.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_config_defaults(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like `configured`, but apply only the settings not already set on the session."""
    defaults = {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }
    return configured(spark, defaults)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"
