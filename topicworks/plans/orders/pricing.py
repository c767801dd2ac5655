"""Price orders by looking up the user's profile as of order time and applying its discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.operators.as_of import as_of_join, as_of_lookup
from topicworks.operators.decode import decode_lenient, decode_valid
from topicworks.operators.lookup import lookup_join
from topicworks.operators.tables import changelog_to_table
from topicworks.payloads import DISCOUNT
from topicworks.sources.scratch import materialize
from topicworks.sources.topics import keyed


def discount_table(discounts: DataFrame) -> DataFrame:
    """Return each profile's current discount. Invalid and null values both act as tombstones."""
    return decode_valid(changelog_to_table(discounts), DISCOUNT).select(
        F.col("msg_key").alias("profile"), *DISCOUNT.columns, "msg_ts"
    )


def look_up_profile(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `profile` and `profile_ts`, if any, for each order's key as of the order time."""
    changes = profiles.withColumns(
        {"profile": F.col("msg_value"), "profile_ts": F.col("msg_ts")}
    )
    return as_of_join(orders, changes, "msg_key", ["profile", "profile_ts"])


def look_up_discount(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Add the current `discount` of each order's profile, if it has one."""
    # Materialize so the size check and the join see the same snapshot, even on a live topic.
    current_discounts = materialize(
        discount_table(discounts).select("profile", "discount")
    )
    return lookup_join(orders, current_discounts, "profile", "left")


def with_profile(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich orders with their profile as of order time, dropping orders without one."""
    return look_up_profile(keyed(orders), profiles).where(F.col("profile").isNotNull())


def apply_discounts(
    orders: DataFrame, profiles: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Subtract the discount from each order's `amount`, dropping orders without a discount.

    The original amount is kept in `gross`. The discounted amount may be negative.
    """
    return (
        look_up_discount(with_profile(orders, profiles), discounts)
        .where(F.col("discount").isNotNull())
        .withColumns(
            {"gross": F.col("amount"), "amount": F.col("amount") - F.col("discount")}
        )
    )


def replay_drift(
    orders: DataFrame, profiles: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Return orders whose discount as of order time differs from the current discount."""
    discount_history = decode_lenient(discounts, DISCOUNT).withColumnsRenamed(
        {"msg_key": "profile", "discount": "discount_then"}
    )
    enriched = with_profile(orders, profiles).select(
        *POSITION_COLUMNS, "msg_ts", "order_id", "amount", "profile"
    )
    with_historical_discount = as_of_lookup(
        enriched, discount_history, "profile", ["discount_then"]
    )
    return (
        look_up_discount(with_historical_discount, discounts)
        .withColumnRenamed("discount", "discount_now")
        .where(~F.col("discount_then").eqNullSafe(F.col("discount_now")))
        .select(
            *POSITION_COLUMNS,
            "order_id",
            "amount",
            "profile",
            "discount_then",
            "discount_now"
        )
    )
