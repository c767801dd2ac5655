"""Grammar-compressed storage for a corpus's token ids, readable by document or by token range.

    <path>/shards   one row per shard of whole documents: their ids and lengths, and a grammar
    <path>/parts    the token offset of each part (a file of consecutive shards)

Parquet is only a container for the serialised grammars. It provides Spark's commit protocol and
works on any file system Spark supports. `parts` is written last and marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.llm.arrays import lengths_to_offsets, to_binary_array, to_list_array
from topicworks.llm.frames import with_exclusive_prefix_sum
from topicworks.llm.grammar import Grammar
from topicworks.llm.tasks import Batches, map_batches, slice_batches
from topicworks.llm.tokenizing import ENCODE_BYTES, TextEncoder
from topicworks.operators.lookup import lookup_join

SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, terminals binary, rules binary, rule_lengths binary, "
    "sequence binary"
)
PART_SCHEMA = "part int, part_start bigint, part_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Rows are large, so check sizes after every row. Small row groups limit reader memory usage.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in `doc_id` order.

    A null or empty text is stored as just `end_id`. All rows are kept, with null ids first. Rows
    sharing an id are ordered by the CRC-32 of their text, so a skewed id can span multiple parts.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = TextEncoder.shared(spark, tokenizer_file, end_id)

    def compress(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            list_offsets = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "start_in_part": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"], list_offsets),
                    "doc_lengths": to_list_array(np.diff(offsets), list_offsets),
                    **{
                        name: [data]
                        for name, data in Grammar.compress(ids).to_bytes().items()
                    },
                }
            )
            start += len(ids)

    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .withColumn("version", F.crc32(F.col("text").cast("binary")))
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version", "text")
    )
    shards = map_batches(sorted_docs, compress, SHARD_SCHEMA)
    shards.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/shards")

    sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    parts = with_exclusive_prefix_sum(
        sizes, "part_tokens", keys=[], order=["part"], stripe=F.shiftright("part", 10)
    )
    parts.withColumnRenamed("before", "part_start").write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as `DOCUMENT_SCHEMA`. `start` is the document's global token offset."""

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_shards(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        grammar.expand(0, shard["n_tokens"]), offsets
                    ),
                }
            )

    shards = _with_global_start(_read_shards(spark, path), _parts(spark, path))
    return map_batches(shards, decode, DOCUMENT_SCHEMA)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at offsets `[start, stop)`, as one row of `start` and `ids` per shard.

    Only shards that overlap the range are read, and only overlapping grammar rules are expanded.
    """

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_shards(batches):
            offset = max(start - shard["start"], 0)
            ids = grammar.expand(offset, min(stop - shard["start"], shard["n_tokens"]))
            yield pa.record_batch(
                {"start": [shard["start"] + offset], "ids": [ids.tobytes()]}
            )

    def filter_overlapping(df: DataFrame, start_col: str, length_col: str) -> DataFrame:
        end = F.least(F.col(start_col) + F.col(length_col), F.lit(stop))
        return df.where(F.greatest(start_col, F.lit(start)) < end)

    parts = filter_overlapping(_parts(spark, path), "part_start", "part_tokens")
    # Literal bounds enable predicate pushdown, so the scan skips all other files.
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = _read_shards(spark, path).where(F.col("part").between(min_part, max_part))
    matching_shards = filter_overlapping(
        _with_global_start(shards, parts), "start", "n_tokens"
    )
    return map_batches(matching_shards, decode, "start bigint, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PART_SCHEMA).parquet(f"{path}/parts")


def _with_global_start(shards: DataFrame, parts: DataFrame) -> DataFrame:
    start = F.col("part_start") + F.col("start_in_part")
    return lookup_join(shards, parts, "part").withColumn("start", start)


def _iter_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_bytes(
                *[shard[field.name] for field in fields(Grammar)]
            )
