"""Apriori-style mining of frequent item pairs and triples.

MLlib's FP-growth has no limit on itemset size, so a few identical large baskets would make it
enumerate all their subsets. Here each level prunes the next: baskets are filtered to frequent
items, and a triple is a candidate only if all three of its pairs are frequent. Candidates are
aggregated map-side, so only the counts are shuffled.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.operators.lookup import lookup_join
from topicworks.sources.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame,
    basket_col: str,
    items_col: str,
    *,
    min_baskets: int,
    min_support: Fraction
) -> DataFrame:
    """Find frequent sorted pairs and triples, with `set_size`, `baskets`, `support` and `lift`."""
    baskets = materialize(
        baskets.select(basket_col, F.array_distinct(items_col).alias("_items"))
    )
    num_baskets = baskets.count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(num_baskets * min_support)
    )

    basket_items = baskets.select(basket_col, F.explode("_items").alias("_item"))
    frequent_items = materialize(
        basket_items.groupBy("_item")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
    )
    basket_counts = materialize(
        lookup_join(basket_items, frequent_items, "_item", "left_semi")
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list("_item")).alias("_rest"))
        .where(F.size("_rest") >= 2)
        .groupBy("_rest")
        .agg(F.count("*").alias("baskets"))
    )
    pairs = materialize(_count_itemsets(basket_counts, 2).where(is_frequent))
    # The minimum support bounds the number of frequent items, and so the length of these lists.
    extensions = pairs.groupBy(F.col("_set")[0].alias("_item")).agg(
        F.collect_list(F.col("_set")[1]).alias("_partners")
    )
    triples = _count_itemsets(basket_counts, 3, extensions).where(is_frequent)

    members = pairs.union(triples).withColumn("_item", F.explode("_set"))
    support = F.col("baskets") / num_baskets
    return (
        lookup_join(
            members,
            frequent_items.select("_item", support.alias("_own_support")),
            "_item",
        )
        .groupBy("_set", "baskets")
        .agg(F.product("_own_support").alias("_expected"))
        .select(
            F.col("_set").alias(items_col),
            F.size("_set").alias("set_size"),
            "baskets",
            support.alias("support"),
            (support / F.col("_expected")).alias("lift"),
        )
    )


def _count_itemsets(
    df: DataFrame, size: int, extensions: DataFrame | None = None
) -> DataFrame:
    """Count itemsets built one item at a time from the sorted remaining candidates in `_rest`."""
    itemsets = df.withColumn("_set", F.slice("_rest", 1, 0))
    for level in range(1, size + 1):
        itemsets = itemsets.select(
            "*", F.posexplode("_rest").alias("_place", "_item")
        ).select(
            "baskets",
            "_item",
            F.array_append("_set", F.col("_item")).alias("_set"),
            F.slice("_rest", F.col("_place") + 2, F.size("_rest")).alias("_rest"),
        )
        if extensions is not None and level < size:
            itemsets = lookup_join(itemsets, extensions, "_item").withColumn(
                "_rest", F.array_intersect("_rest", "_partners")
            )
        itemsets = itemsets.select("baskets", "_set", "_rest")
    return itemsets.groupBy("_set").agg(F.sum("baskets").alias("baskets"))
