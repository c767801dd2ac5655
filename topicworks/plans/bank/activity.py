"""Active account estimates and linked account detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.functions.clock import utc_day
from topicworks.operators.components import connected_components
from topicworks.operators.lookup import skew_join
from topicworks.sources.scratch import materialize

# 2^14 buckets: 8 KB per day, and a standard error under 1%.
SKETCH_BITS = 14


def build_daily_sketches(movements: DataFrame) -> DataFrame:
    """Compute each day's movement count and a HyperLogLog sketch of its active accounts."""
    # Hash accounts first because the sketch ignores the empty string, which is a valid account.
    return movements.groupBy(utc_day("msg_ts").alias("activity_day")).agg(
        F.count("*").alias("movements"),
        F.hll_sketch_agg(F.xxhash64("account"), SKETCH_BITS).alias("accounts"),
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate the active accounts for each day and for the seven-day window ending on it."""
    window_ends = F.array(*[F.date_add("activity_day", days) for days in range(7)])
    weekly_counts = (
        sketches.withColumn("activity_day", F.explode(window_ends))
        .groupBy("activity_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_week"))
    )
    day_count = F.hll_sketch_estimate("accounts").alias("accounts_day")
    return sketches.select("activity_day", "movements", day_count).join(
        weekly_counts, "activity_day"
    )


def estimate_accounts_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the number of distinct active accounts in an inclusive date range."""
    in_range = sketches.where(F.col("activity_day").between(first_day, last_day))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("accounts"))).first()[0]


def group_linked_accounts(movements: DataFrame) -> DataFrame:
    """Group accounts into connected components and add each group's size and total balance.

    Each movement links its record key to its payload user.
    """
    edges = materialize(
        movements.groupBy("account", "user_id").agg(F.sum("movement").alias("balance"))
    )
    vertices = (
        edges.select("account", "balance")
        .union(
            edges.where(F.col("user_id") != F.col("account")).select(
                "user_id", F.lit(0.0)
            )
        )
        .groupBy("account")
        .agg(F.sum("balance").alias("balance"))
    )
    components = connected_components(edges, "account", "user_id").toDF(
        "account", "group_id"
    )
    members = materialize(
        vertices.join(components, "account", "left").withColumn(
            "group_id", F.coalesce("group_id", "account")
        )
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("balance").alias("group_balance")
    )
    return skew_join(members, group_totals, "group_id").select(
        "account", "group_id", "group_size", "group_balance"
    )
