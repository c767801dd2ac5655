"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicworks.workers import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices of at most `max_bytes` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches sliced by `text` size. It must return a dict of columns by name."""

    def process_slices(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch)) for batch in slice_batches(batches, max_bytes)
        )

    return map_batches(df, process_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Broadcast `func` and return an Arrow UDF that applies it to size-limited slices of texts."""
    add_package_to_worker_path(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_slices(texts: pa.Array) -> pa.Array:
        batches = slice_batches(pa.table({"text": texts}).to_batches())
        return pa.concat_arrays(
            [broadcast_func.value(batch["text"]) for batch in batches]
        )

    return F.arrow_udf(process_slices, return_type)
