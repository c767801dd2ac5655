"""Batch and streaming topic readers. A location is a Parquet file, a directory or a Kafka URL."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ARRIVAL_SCHEMA, ENVELOPE_SCHEMA, POSITION_COLUMNS
from topicworks.settings import FILES_PER_BATCH, RECORDS_PER_BATCH
from topicworks.sources import kafka
from topicworks.sources.folder import Folder
from topicworks.sources.stored import Schema, latest_version_path, read_table


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read all records currently in a topic as a batch."""
    if kafka.is_kafka(location):
        reader = spark.read.format("kafka").options(**_kafka_options(spark, location))
        return kafka.from_kafka(reader.load())
    return read_table(spark, location, ENVELOPE_SCHEMA)


def stream_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read a topic as a stream, starting from its earliest record."""
    if not kafka.is_kafka(location):
        return stream_table(spark, location, ENVELOPE_SCHEMA)
    reader = spark.readStream.format("kafka").options(**_kafka_options(spark, location))
    if limit := RECORDS_PER_BATCH.get(spark):
        reader = reader.option("maxOffsetsPerTrigger", limit)
    return kafka.from_kafka(reader.load())


def stream_topics(spark: SparkSession, **locations: str) -> DataFrame:
    """Read several topics as one stream, with each record's topic name in a `topic` column."""
    return union_topics(
        {name: stream_topic(spark, path) for name, path in locations.items()}
    )


def stream_table(
    spark: SparkSession, location: str, schema: Schema, *, divisible: bool = True
) -> DataFrame:
    """Stream a Parquet file, or all files that arrive under a directory, recursively.

    If `divisible` is False, each micro-batch reads all new files, ignoring `FILES_PER_BATCH`.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if divisible and (limit := FILES_PER_BATCH.get(spark)):
        reader = reader.option("maxFilesPerTrigger", limit)
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent, separator, filename = location.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}")
    return reader.parquet(latest_version_path(spark, location))


def keyed(records: DataFrame) -> DataFrame:
    """Drop records with a null key, which cannot contribute to a table, aggregate or join."""
    return records.where(F.col("msg_key").isNotNull())


def with_arrival_time(records: DataFrame, arrivals_path: str) -> DataFrame:
    """Join `arrived_ts` from the arrivals table on partition and offset, defaulting to `msg_ts`."""
    arrival_times = read_table(records.sparkSession, arrivals_path, ARRIVAL_SCHEMA)
    joined_df = records.join(arrival_times, list(POSITION_COLUMNS), "left")
    return joined_df.withColumn("arrived_ts", F.coalesce("arrived_ts", "msg_ts"))


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union topics by column name, adding a `topic` column. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("topic"), "*") for name, df in topics.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def filter_topic(records: DataFrame, name: str) -> DataFrame:
    """Select one topic's rows from a union of topics."""
    return records.where(F.col("topic") == name).drop("topic")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory, which holds one `<name>.parquet` per table."""
    return f"{data_dir}/{name}.parquet"


def load_topics(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named topics from a data directory."""
    return [load_topic(spark, data_dir, name) for name in names]


def load_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one topic from a data directory."""
    return read_topic(spark, table_path(data_dir, name))


def _kafka_options(spark: SparkSession, location: str) -> dict[str, str]:
    # Without `minPartitions`, decoding parallelism is limited to the topic's partition count.
    min_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return {"minPartitions": min_partitions, **kafka.reader_options(location)}
