"""Source mixing to target weights, using Sainte-Laguë apportionment of fixed-size blocks.

The mix consists of blocks with equal word counts. Blocks are allocated to sources in proportion to
their targets, then to each source's shards in proportion to shard size. Each shard concatenates its
documents in a seeded order and splits the result into blocks. It selects its quota of consecutive
blocks from a seeded starting block, wrapping around as often as needed. This samples each source
evenly and splits at most two documents per shard.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.llm.apportionment import allocate_capped_shares, sainte_lague
from topicworks.llm.frames import ROW_STRUCT_COLUMN, pack_columns, unpack_columns
from topicworks.llm.tasks import make_text_udf
from topicworks.llm.texts import Texts
from topicworks.operators.lookup import lookup_join
from topicworks.sources.scratch import materialize
from topicworks.workers import add_package_to_worker_path

# Takes all source names, sorted by code point with null last, and returns their weights.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]

# Targets are computed on the driver, which collects one total per source.
MAX_SOURCES = 1 << 20
# A single task allocates each source's blocks, so past this limit shards grow in size instead.
MAX_SHARDS = 1 << 16
# The requested block size is reduced if a source's target would span fewer blocks than this.
MIN_BLOCKS = 1000


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`."""
    return lambda sources: [weights.get(source, default) for source in sources]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns `weights` to sources in round-robin order."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add a `size` column with the word count of `text`, or 0 if it is null."""
    word_count_udf = make_text_udf(docs.sparkSession, _count_words, "bigint")
    return docs.withColumn("size", word_count_udf("text"))


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    *,
    scale: float = 1.0,
    max_repeats: int = 1,
    block_size: int = 2048,
    shard_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row to sample, given `doc_id`, `source` and `size` columns.

    A budget of `scale` times the total size is split across sources by weight, with each source
    capped at `max_repeats` times its own size. Returns every row with its source's `source_size`
    and `target`, its sampled `spans` (`start` and `length`), and their total length, `taken`.
    Existing columns with these names are overwritten. Null is treated as its own source, a null
    size is 0, duplicate rows count separately, and empty input gives empty output. The result is
    deterministic for the same rows and seed.
    """
    sized_df = pack_columns(
        docs,
        F.struct("source").alias("group"),
        F.zeroifnull("size").cast("bigint").alias("size"),
    )
    # Include the size in the hash so rows with null or duplicate ids also spread across shards.
    rows_df = sized_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), f"{ROW_STRUCT_COLUMN}.doc_id", "size")
    )
    shard_count = F.least(F.ceil(F.count("*") / shard_docs), F.lit(MAX_SHARDS))
    shard_counts_df = materialize(rows_df.groupBy("group").agg(shard_count.alias("n")))
    rows_df = lookup_join(rows_df, shard_counts_df, "group").withColumn(
        "shard", F.pmod("draw", "n")
    )
    shards_df = materialize(
        rows_df.groupBy("group", "shard").agg(F.sum("size").alias("shard_size"))
    )
    sources_df, block_size = _plan_sources(
        shards_df, weigh, scale, max_repeats, block_size
    )
    quotas_df = materialize(_plan_shards(shards_df.join(sources_df, "group")))

    size = F.col("size")
    shard_size = F.col("shard_size")
    num_blocks = F.greatest(F.ceil(shard_size / block_size), F.lit(1))
    range_start = (
        F.pmod(F.xxhash64(F.lit(seed), "group", "shard"), num_blocks) * block_size
    )
    range_end = range_start + F.least(
        F.col("quota") * block_size, shard_size * max_repeats
    )
    shard_window = Window.partitionBy("group", "shard").orderBy("draw", size)
    doc_offset = (
        F.sum(size).over(shard_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    repeat_offsets = [
        F.col("place") + repeat * shard_size for repeat in range(max_repeats + 1)
    ]
    spans = F.array(
        *[
            _overlap_range(start, size, range_start, range_end)
            for start in repeat_offsets
        ]
    )
    plan_df = lookup_join(rows_df, quotas_df, ["group", "shard"]).withColumn(
        "place", doc_offset
    )
    return unpack_columns(
        plan_df.withColumn("spans", F.filter(spans, lambda span: span["length"] > 0)),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.aggregate(
            "spans.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
        spans=F.col("spans"),
    )


def resample_documents(
    docs: DataFrame, mix_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repeat each document, unchanged, according to a `mix_sources` plan based on word counts.

    The few partially sampled documents are rounded to whole copies. Texts with no words are
    never sampled.
    """
    plan_df = mix_fn(
        with_word_counts(pack_columns(docs, "doc_id", "source", "text")).drop("text")
    )
    num_copies = F.round(F.try_divide("taken", "size")).cast("int")
    return unpack_columns(
        plan_df.select(
            F.explode(F.array_repeat(ROW_STRUCT_COLUMN, num_copies)).alias(
                ROW_STRUCT_COLUMN
            )
        )
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(Texts.of(texts).words().offsets))


def _plan_sources(
    shards_df: DataFrame,
    weigh: WeightFunction,
    scale: float,
    max_repeats: int,
    block_size: int,
) -> tuple[DataFrame, int]:
    """Return each source's size, `target` and number of `blocks`, plus the effective block size."""
    totals_df = shards_df.groupBy("group.source").agg(
        F.sum("shard_size").alias("source_size")
    )
    sources = totals_df.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    sizes = sources["source_size"].to_numpy()
    weights = np.array(weigh(sources["source"].to_pylist()), float)
    targets = allocate_capped_shares(
        scale * sizes.sum(), weights, max_repeats * sizes.astype(float)
    )
    min_target = targets[targets > 0].min(initial=np.inf)
    block_size = int(np.clip(min_target / MIN_BLOCKS, 1, block_size))
    block_counts = sainte_lague(targets, round(targets.sum() / block_size))
    plan_table = sources.append_column("target", [targets]).append_column(
        "blocks", [block_counts]
    )
    plan_df = shards_df.sparkSession.createDataFrame(plan_table)
    return plan_df.withColumn("group", F.struct("source")).drop("source"), block_size


def _plan_shards(shards_df: DataFrame) -> DataFrame:
    """Add `quota`, the number of its source's blocks allocated to each shard."""

    def allocate_quotas(source_shards: pa.Table) -> pa.Table:
        source_shards = source_shards.sort_by("shard")
        quotas = sainte_lague(
            source_shards["shard_size"].to_numpy(), source_shards["blocks"][0].as_py()
        )
        return source_shards.append_column("quota", [quotas])

    add_package_to_worker_path(shards_df.sparkSession)
    schema = shards_df.withColumn("quota", F.col("blocks")).schema
    return shards_df.groupBy("group").applyInArrow(allocate_quotas, schema)


def _overlap_range(
    doc_start: Column, doc_size: Column, range_start: Column, range_end: Column
) -> Column:
    """Return a document's overlap with `[range_start, range_end)`, relative to `doc_start`."""
    overlap_start = F.greatest(doc_start, range_start)
    length = F.least(doc_start + doc_size, range_end) - overlap_start
    return F.struct((overlap_start - doc_start).alias("start"), length.alias("length"))
