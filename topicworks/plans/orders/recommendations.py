"""Product recommendations based on cohorts of users with the same favourite product.

A user's favourite is their most-ordered product, weighted by its popularity. Products are ranked
within each cohort, and each user is recommended the top-ranked ones they have not purchased,
falling back to the overall best sellers. Each purchase contributes to only one ranking, so the
cost scales with the number of purchases: no product pairs are generated, and no user is scored
against the whole catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicworks.operators.lookup import lookup_join, skew_join
from topicworks.operators.scan import running_count, scan
from topicworks.sources.scratch import materialize
from topicworks.sources.topics import keyed

# Added to best-seller ranks so fallback candidates sort after all cohort candidates.
_FALLBACK_RANK_OFFSET = 1 << 32


def recommend_products(orders: DataFrame, top_k: int) -> DataFrame:
    """Recommend `top_k` unpurchased products per user, or fewer if not enough exist."""
    purchases = materialize(
        keyed(orders)
        .select(
            F.col("msg_key").alias("user_id"), F.explode("products").alias("product")
        )
        .groupBy("user_id", "product")
        .agg(F.count("*").alias("units"))
    )
    products = materialize(
        purchases.groupBy("product").agg(F.count("*").alias("buyers"))
    )
    users = materialize(_get_user_favourites(purchases, products))

    # If a user has purchased n products, the top n + `top_k` ranks contain `top_k` new ones.
    rank_range = F.sequence(F.lit(1), F.col("owned") + top_k)
    user_ranks = users.withColumn("place", F.explode(rank_range))
    cohort_candidates = lookup_join(
        user_ranks,
        _rank_by_favourite(purchases, users, products),
        ["favourite", "place"],
    )
    fallbacks = lookup_join(user_ranks, _rank_best_sellers(products), "place")
    candidates = cohort_candidates.unionByName(
        fallbacks.withColumn("place", F.col("place") + _FALLBACK_RANK_OFFSET)
    )

    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return (
        candidates.groupBy("user_id", "product")
        .agg(F.min("place").alias("place"))
        .join(purchases, ["user_id", "product"], "left_anti")
        .select("user_id", rank.alias("suggestion_rank"), "product")
        .where(F.col("suggestion_rank") <= top_k)
    )


def _get_user_favourites(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's `favourite` and their number of distinct purchased products (`owned`)."""
    affinity = F.sqrt("units") * F.log1p("buyers")
    return (
        lookup_join(purchases, products, "product")
        .groupBy("user_id")
        .agg(
            F.max_by("product", F.struct(affinity, "product")).alias("favourite"),
            F.count("*").alias("owned"),
        )
    )


def _rank_by_favourite(
    purchases: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    # Down-weight users who buy many products, as each purchase carries less signal. Integer
    # weights make the sum order-independent, so rankings are deterministic.
    weight = F.ceil(1000 / F.sqrt("owned"))
    scores = (
        skew_join(purchases, users, "user_id")
        .groupBy("favourite", "product")
        .agg(F.sum(weight).alias("votes"))
    )
    return _rank_products(
        materialize(lookup_join(scores, products, "product")), "votes", "buyers"
    )


def _rank_best_sellers(products: DataFrame) -> DataFrame:
    return _rank_products(products.withColumn("favourite", F.lit("")), "buyers").drop(
        "favourite"
    )


def _rank_products(scores: DataFrame, *score_columns: str) -> DataFrame:
    """Rank products per `favourite` by `score_columns` descending; `place` is the 1-based rank."""
    negated_scores = scores.withColumns(
        {column: -F.col(column) for column in score_columns}
    )
    ranked = scan(
        negated_scores,
        ["favourite"],
        [*score_columns, "product"],
        place=running_count(),
    )
    return materialize(ranked.select("favourite", "place", "product"))
