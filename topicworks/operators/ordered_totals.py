"""Per-key floating-point totals that exactly match sequential summation at any scale.

Rounding depends on the order of addition, and a total's sign can affect later steps, so partial
sums cannot be merged. Instead, a key's segments are sorted in parallel and only their amounts are
packed into fixed-size blocks. A single streaming pass propagates the total through the key's
blocks, holding one at a time. All other columns stay distributed across the segments.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topicworks.operators.lookup import lookup_join
from topicworks.operators.segments import KEY, SEGMENT, Segments
from topicworks.sources.scratch import materialize
from topicworks.workers import add_package_to_worker_path

BLOCK_ROWS = 1 << 16

_NON_NEGATIVE_STATE_SCHEMA = (
    "total double, accepted bigint, declined bigint, declined_amount double"
)


def running_total(df: DataFrame, segments: Segments, amount: str) -> DataFrame:
    """Add `total_before` and `total_after` to each row. Segment IDs must already be assigned."""
    window = Window.partitionBy(*segments.groups).orderBy(*segments.order)
    with_initial = df.withColumn("_opening", F.lit(0.0))
    if segments.any_busy:
        states = _propagate_block_state(
            df.where(segments.is_busy()), segments, amount, _add, "total double"
        )
        initial_totals = states.where(F.col("block") == 0).select(
            KEY, SEGMENT, F.col("before.total").alias("_opening")
        )
        keyed = df.select("*", segments.key())
        with_initial = lookup_join(
            keyed, materialize(initial_totals), [KEY, SEGMENT], "left"
        )
    initial = F.zeroifnull("_opening")
    addend = F.when(F.row_number().over(window) == 1, initial).otherwise(0.0) + F.col(
        amount
    )
    total = F.sum("_addend")
    return with_initial.withColumn("_addend", addend).select(
        *df.columns,
        F.coalesce(
            total.over(window.rowsBetween(Window.unboundedPreceding, -1)), initial
        ).alias("total_before"),
        total.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "total_after"
        ),
    )


def non_negative_total(
    df: DataFrame, key: str, amount: str, order: Sequence[str]
) -> DataFrame:
    """Sum each key's amounts in order, declining any that would make the total negative.

    Returns the final `total`, `accepted` and `declined` row counts, and `declined_amount` per key.
    """
    segments = Segments.measure(df, [key], order)
    return (
        _propagate_block_state(
            segments.assign(df),
            segments,
            amount,
            _add_or_decline,
            _NON_NEGATIVE_STATE_SCHEMA,
        )
        .groupBy(KEY)
        .agg(F.max_by("after", F.struct(SEGMENT, "block")).alias("last"))
        .select(f"{KEY}.*", "last.*")
    )


def _add(state: tuple, amounts: np.ndarray) -> tuple:
    # `cumsum` adds strictly from left to right, whereas `sum` uses pairwise summation.
    return (np.append(state, amounts).cumsum()[-1],)


def _add_or_decline(state: tuple, amounts: np.ndarray) -> tuple:
    total, accepted, declined, declined_amount = state
    for amount in amounts.tolist():
        if total + amount < 0:
            declined = declined + 1
            declined_amount = declined_amount + amount
        else:
            total, accepted = total + amount, accepted + 1
    return total, accepted, declined, declined_amount


def _propagate_block_state(
    df: DataFrame,
    segments: Segments,
    amount: str,
    update_state: Callable[[tuple, np.ndarray], tuple],
    state_schema: str,
) -> DataFrame:
    """Return the state `before` and `after` each segment's blocks, starting from zeros per key."""
    state_type = StructType.fromDDL(state_schema)
    arrow_type = to_arrow_type(state_type)

    def fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            before, after = [], []
            for key, amounts in zip(
                batch[KEY].to_pylist(), batch["amounts"], strict=True
            ):
                before.append(state if key == current_key else (0,) * len(state_type))
                current_key = key
                state = update_state(before[-1], amounts.values.to_numpy())
                after.append(state)
            block_ids = {name: batch[name] for name in (KEY, SEGMENT, "block")}
            states = {
                "before": pa.array(before, arrow_type),
                "after": pa.array(after, arrow_type),
            }
            yield pa.record_batch(block_ids | states)

    row_number = F.row_number().over(
        Window.partitionBy(KEY, SEGMENT).orderBy(*segments.order)
    )
    blocks = (
        df.select(segments.key(), SEGMENT, *segments.order, amount)
        .withColumn("_place", row_number - 1)
        .groupBy(KEY, SEGMENT, F.floor(F.col("_place") / BLOCK_ROWS).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("_place", amount)))[amount].alias(
                "amounts"
            )
        )
        .repartition(KEY)
        .sortWithinPartitions(KEY, SEGMENT, "block")
    )
    schema = (
        blocks.drop("amounts").schema.add("before", state_type).add("after", state_type)
    )
    add_package_to_worker_path(df.sparkSession)
    return blocks.mapInArrow(fold_blocks, schema)
