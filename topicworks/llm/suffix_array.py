"""Suffix array construction over multiple symbol sequences, using prefix doubling on DataFrames.

A suffix's rank is the number of suffixes that sort before it by their first `depth` symbols.
Suffixes of equal rank therefore form a longest common prefix (LCP) interval, sharing at least
`depth` symbols. Sorting each interval by the rank `depth` positions ahead doubles the depth (Manber
and Myers, 1993). A unique symbol cannot be part of a repeat, so it is dropped and ends the
preceding run; a run is finalised once the depth exceeds its length (Dementiev et al., 2008).

Small intervals are sorted with a window function. Large intervals are aggregated by their next
rank instead, so that no single task has to hold an entire large interval.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.llm.frames import with_exclusive_prefix_sum
from topicworks.sources.scratch import materialize

# Key columns that identify a sequence (also its sort key) and a symbol.
SEQUENCE_COLUMNS = ("doc_id", "version")
SYMBOL_COLUMNS = ("symbol_hash", "symbol_check")
# Intervals with more suffixes than this are split by aggregation instead of a window function.
WINDOW_ROWS = 1024

# Sentinel rank for the end of a run. Sorts before all other ranks.
_END_RANK = -1


def build_suffix_array(
    symbols: DataFrame, *, exact_to: int = 1, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Build a suffix array from `SEQUENCE_COLUMNS`, `position` and the `SYMBOL_COLUMNS` hashes.

    Returns the rows whose symbol occurs more than once, with the symbol columns replaced by:

    * `length`: the number of symbols from this position to the end of the run of recurring symbols;
    * `rank`: the suffix's index in the array, with equal suffixes sharing the lowest index;
    * `copied`, `origin`: the prefix length of the deepest LCP interval in which the suffix is not
      the first occurrence, and the `doc_id` of that first occurrence; 0 and null if there is none.
      The depth increments by one up to `exact_to` and then doubles, so longer matches may be up to
      twice the reported length.

    Duplicate rows are returned once, and each dropped duplicate leaves a gap in the ranks.
    """

    def get_step(depth: int) -> int:
        return 1 if depth < exact_to else depth

    depth, finished, ranked = 1, [], _assign_initial_ranks(symbols)
    while True:
        is_large = (F.col("size") > window_rows) & (F.col("length") >= depth)
        suffixes = materialize(_with_next_rank(ranked, get_step(depth)))
        num_moved, num_large = suffixes.agg(
            F.count_if("moved"), F.count_if(is_large)
        ).first()
        if not num_moved:
            break
        finished.append(suffixes.where(F.col("stretch") < depth))
        remaining = suffixes.where(F.col("stretch") >= depth)
        refined = _split_by_sorting(
            remaining.where(~is_large & (F.col("length") >= depth))
        )
        if num_large:
            refined = refined.unionByName(_split_by_counting(remaining.where(is_large)))
        unchanged = remaining.where(F.col("length") < depth).withColumn(
            "moved", F.lit(False)
        )
        depth += get_step(depth)
        ranked = _update_ranks(refined, depth).unionByName(unchanged)
    # No interval was split, so the ranks have converged: suffixes in an interval match in full.
    match_length = F.when(F.col("copied") == depth, F.col("length")).otherwise(
        F.col("copied")
    )
    finished.append(suffixes.withColumn("copied", match_length))
    return reduce(DataFrame.unionByName, finished).drop(
        "stretch", "size", "next", "moved"
    )


def _assign_initial_ranks(symbols: DataFrame) -> DataFrame:
    recurring = materialize(
        _aggregate_intervals(symbols, *SYMBOL_COLUMNS).where(F.col("size") > 1)
    )
    bucket = F.shiftright(SYMBOL_COLUMNS[0], 52)
    ranks = with_exclusive_prefix_sum(
        recurring, "size", keys=[], order=SYMBOL_COLUMNS, stripe=bucket
    )
    position = F.col("position")
    seq_window = Window.partitionBy(*SEQUENCE_COLUMNS).orderBy("position")
    run_window = Window.partitionBy(*SEQUENCE_COLUMNS, "dropped")
    defaults = {"rank": F.lit(0), "copied": F.lit(0), "origin": F.lit(None)}
    runs = (
        symbols.join(ranks, list(SYMBOL_COLUMNS))
        .withColumn("is_repeat", F.lag(position).over(seq_window).eqNullSafe(position))
        .where(~F.col("is_repeat"))
        .withColumn("dropped", position - F.row_number().over(seq_window))
        .withColumn("stretch", F.count("*").over(run_window))
        .withColumn("length", F.max(position).over(run_window) - position + 1)
        .drop(*SYMBOL_COLUMNS, "is_repeat", "dropped")
    )
    return _update_ranks(runs.withColumns(defaults), 1).withColumn("moved", F.lit(True))


def _with_next_rank(suffixes: DataFrame, step: int) -> DataFrame:
    next_rank = F.lead("rank", step).over(
        Window.partitionBy(*SEQUENCE_COLUMNS).orderBy("position")
    )
    return suffixes.withColumn(
        "next", F.when(F.col("length") > step, next_rank).otherwise(_END_RANK)
    )


def _split_by_sorting(suffixes: DataFrame) -> DataFrame:
    """Add each subinterval's `size`, `earliest` suffix and offset within its parent (`before`)."""
    parent_window = Window.partitionBy("rank").orderBy(
        "next", *SEQUENCE_COLUMNS, "position"
    )
    child_window = Window.partitionBy("rank", "next").orderBy(
        *SEQUENCE_COLUMNS, "position"
    )
    full_window = child_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return suffixes.withColumn(
        "before", F.row_number().over(parent_window)
    ).withColumns(
        {
            "before": F.col("before") - F.row_number().over(child_window),
            "size": F.count("*").over(full_window),
            "earliest": F.first(_suffix_position()).over(full_window),
        }
    )


def _split_by_counting(suffixes: DataFrame) -> DataFrame:
    """Add the `_split_by_sorting` columns using an aggregation and join, so AQE can handle skew."""
    intervals = _aggregate_intervals(suffixes, "rank", "next")
    bucket = F.shiftright("next", 16)
    offsets = with_exclusive_prefix_sum(
        intervals, "size", keys=["rank"], order=["next"], stripe=bucket
    )
    return suffixes.drop("size").join(offsets, ["rank", "next"])


def _aggregate_intervals(suffixes: DataFrame, *group_cols: str) -> DataFrame:
    return suffixes.groupBy(*group_cols).agg(
        F.count("*").alias("size"), F.min(_suffix_position()).alias("earliest")
    )


def _update_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    """Re-rank suffixes at a new depth, marking all but the earliest per interval as duplicates."""
    is_duplicate = _suffix_position() != F.col("earliest")
    updates = {
        "rank": F.col("rank") + F.col("before"),
        "moved": F.col("before") > 0,
        "copied": F.when(is_duplicate, F.least("length", F.lit(depth))).otherwise(
            F.col("copied")
        ),
        "origin": F.when(is_duplicate, F.col("earliest.doc_id")).otherwise(
            F.col("origin")
        ),
    }
    return suffixes.withColumns(updates).drop("before", "earliest")


def _suffix_position() -> Column:
    return F.struct(*SEQUENCE_COLUMNS, "position")
