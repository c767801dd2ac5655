"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It never increases the edge count and converges in few iterations even on long chains. It only
aggregates the minimum neighbour per node, so a hub's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.operators.lookup import skew_join
from topicworks.sources.scratch import passes


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, omitting that node's own row."""
    initial_edges = (
        edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    iterations = passes(initial_edges, lambda df: _small_star(_large_star(df)))
    converged = next(df for df in iterations if df.where("moved").isEmpty())
    return converged.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return _deduplicate_edges(
        skew_join(edges, min_neighbours, "low", "left").select(
            "high",
            F.coalesce("least", "low").alias("low"),
            F.isnotnull("least").alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("least")
    return _deduplicate_edges(
        skew_join(edges, _min_neighbours(edges), "high").select(
            F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | is_moved).alias("moved"),
        )
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
