"""Split hot keys into segments that can be processed in parallel.

A window partitioned by key sends all of a key's rows to one task. `Segments` detects keys that are
too large for that and range-partitions each at evenly spaced split points. The split points come
from a small sample. They affect only how work is distributed: every row is still processed.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.settings import SEGMENT_ROWS
from topicworks.sources.scratch import cached

KEY = "_key"
SEGMENT = "_segment"

# Segment size grows to keep the split points within this limit, which bounds the broadcast size.
MAX_CUTS = 1 << 17
SAMPLES_PER_SEGMENT = 32
INITIAL_SAMPLE_SIZE = 4096


@dataclass(frozen=True)
class Segments:
    """Split points for each hot key. All other keys have a single segment, numbered 0."""

    keys: Sequence[str]
    order: Sequence[str]
    # Approximate maximum number of rows per segment.
    size: int
    busy_hashes: Sequence[int] = ()
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Segments":
        """Sample `df` to find hot keys and their split points.

        The `order` columns must have no nulls and no ties within a key. Records are sampled by
        position, so Spark filters them before decoding any payload. Materialize the output of a
        join or window before passing it in.
        """
        spark = df.sparkSession
        size = SEGMENT_ROWS.get(spark)
        sample_interval = max(1, size // SAMPLES_PER_SEGMENT)
        id_columns = (
            POSITION_COLUMNS if set(POSITION_COLUMNS) <= set(df.columns) else order
        )
        sample = df.where(
            _hash_sample_filter(sample_interval, F.xxhash64(*id_columns))
        ).select(F.struct(*keys).alias(KEY), F.struct(*order).alias("_point"))
        with cached(sample) as probes:
            sample_count, max_per_key = _sizes(probes)
            step = max(size // sample_interval, math.ceil(sample_count / MAX_CUTS))
            if max_per_key < step:
                return cls(keys, order, size)
            split_points = _select_split_points(probes, step)
            splits_arrow = split_points.toArrow()
        if not splits_arrow:
            return cls(keys, order, step * sample_interval)
        return cls(
            keys,
            order,
            step * sample_interval,
            busy_hashes=splits_arrow["_hash"].to_pylist(),
            cuts=spark.createDataFrame(splits_arrow, split_points.schema).select(
                KEY, "_cuts"
            ),
            most_cuts=max(map(len, splits_arrow["_cuts"])),
        )

    @property
    def any_busy(self) -> bool:
        return self.cuts is not None

    @property
    def groups(self) -> Sequence[str]:
        """The grouping columns that identify a segment."""
        return [*self.keys, SEGMENT] if self.any_busy else self.keys

    def key(self) -> Column:
        """Return the key columns as a struct, for null-safe comparison."""
        return F.struct(*self.keys).alias(KEY)

    def is_busy(self) -> Column:
        """Return a predicate that matches every row of a hot key and supports pushdown."""
        if not self.any_busy:
            return F.lit(False)
        # Build a SQL string because `isin` would make a JVM call for each of thousands of keys.
        columns = ", ".join(f"`{name}`" for name in self.keys)
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(map(str, self.busy_hashes))})"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's segment number: the count of its key's split points at or before it."""
        df = df.withColumn(SEGMENT, F.lit(0))
        if not self.any_busy:
            return df
        joined = df.select("*", self.key()).join(F.broadcast(self.cuts), KEY, "left")
        # Binary search, unrolled for code generation. Each step explodes a one-element array to
        # stop the optimizer from inlining all the preceding steps into it.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col(SEGMENT) + (1 << bit)
            reaches_split = F.get("_cuts", candidate - 1) <= F.struct(*self.order)
            next_segment = F.when(reaches_split, candidate).otherwise(F.col(SEGMENT))
            joined = joined.withColumn(SEGMENT, F.explode(F.array(next_segment)))
        return joined.select(*df.columns)

    def busy_segments(self) -> DataFrame:
        """Return one row per segment of each hot key, fewer than `2 * MAX_CUTS` in total."""
        segment_ids = F.sequence(F.lit(0), F.size("_cuts"))
        return self.cuts.select(KEY, F.explode(segment_ids).alias(SEGMENT))


def _hash_sample_filter(count: int, row_hash: Column) -> Column:
    return F.pmod(row_hash, F.lit(count)) == 0


def _sizes(probes: DataFrame) -> tuple[int, int]:
    """Return the sample count and an upper bound on the samples per key.

    For small inputs, such as most micro-batches, one limited collect gives both in a single job.
    """
    key_hashes = (
        probes.select(F.xxhash64(KEY))
        .limit(INITIAL_SAMPLE_SIZE)
        .toArrow()[0]
        .to_pylist()
    )
    if len(key_hashes) < INITIAL_SAMPLE_SIZE:
        return len(key_hashes), max(Counter(key_hashes).values(), default=0)
    sample_count = probes.count()
    return sample_count, sample_count


def _select_split_points(probes: DataFrame, step: int) -> DataFrame:
    """Collect every `step`-th sample per key into a sorted array, omitting keys with too few."""
    # Downsample very large inputs first, to bound the number of rows that one task ranks.
    downsample_factor = max(1, step // SAMPLES_PER_SEGMENT)
    row_number = F.row_number().over(Window.partitionBy(KEY).orderBy("_point"))
    return (
        probes.where(_hash_sample_filter(downsample_factor, F.hash("_point")))
        .withColumn("_place", row_number)
        .where(F.col("_place") % math.ceil(step / downsample_factor) == 0)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list("_point")).alias("_cuts"))
        .withColumn("_hash", F.xxhash64(f"{KEY}.*"))
    )
