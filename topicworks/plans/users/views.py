"""Views that combine profiles, colours, balances and orders by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.operators.as_of import scan_as_of
from topicworks.operators.scan import running_sum


def with_balance(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Add the account's movement count and balance as of each order's timestamp."""
    keyed_movements = movements.select(
        *POSITION_COLUMNS, "msg_ts", F.col("account").alias("msg_key"), "movement"
    )
    movement = F.col("movement")
    return scan_as_of(
        orders,
        keyed_movements,
        "msg_key",
        movements=running_sum(F.when(movement.isNotNull(), 1)),
        balance_then=running_sum(movement),
    ).fillna(0, ["movements", "balance_then"])


def build_user_overview(
    profiles: DataFrame, colours: DataFrame, balances: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per user found in any of the current-state tables or the keyed orders.

    Uses a union and a single aggregation, since three full outer joins would shuffle three times.
    """
    order_totals = orders.groupBy(F.col("msg_key").alias("user_id")).agg(
        F.count("*").alias("order_records"), F.sum("amount").alias("order_amount")
    )
    unioned_df = (
        profiles.select("user_id", "profile")
        .unionByName(colours.select("user_id", "colour"), allowMissingColumns=True)
        .unionByName(
            balances.select(F.col("account").alias("user_id"), "balance"),
            allowMissingColumns=True,
        )
        .unionByName(order_totals, allowMissingColumns=True)
    )
    agg_exprs = [
        F.max(name).alias(name) for name in unioned_df.columns if name != "user_id"
    ]
    return unioned_df.groupBy("user_id").agg(*agg_exprs).fillna(0, ["order_records"])
