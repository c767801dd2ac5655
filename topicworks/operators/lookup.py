"""Joins between a large fact table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from topicworks.settings import BROADCAST_BYTES

# Per-row memory overhead in a broadcast hash table.
ROW_OVERHEAD_BYTES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast limit. Triggers a Spark job."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(ROW_OVERHEAD_BYTES))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, falling back to `skew_join`."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)
    return skew_join(facts, lookup, on, how)


def narrow_to_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter rows to the keys in `wanted` if those can be broadcast; otherwise return all rows.

    This avoids shuffling a large table to process a small micro-batch.
    """
    keys = wanted.select(key).distinct()
    return (
        rows.join(F.broadcast(keys), key, "left_semi") if fits_broadcast(keys) else rows
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join so that adaptive query execution can split a hot key's facts across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table that was
    just aggregated by the join key does not, so a rebalance hint forces an extra shuffle.
    """
    return facts.join(lookup.hint("rebalance"), on, how)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.lit(8)
    return F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
