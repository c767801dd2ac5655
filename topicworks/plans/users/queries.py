"""User queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.operators.tables import last_records
from topicworks.plans.bank.balances import account_balances
from topicworks.plans.bank.movements import valid_movements
from topicworks.plans.colours.counts import latest_user_colours
from topicworks.plans.colours.lines import parse_lines
from topicworks.plans.orders.records import valid_orders
from topicworks.plans.profiles.tables import active_profiles
from topicworks.plans.users.erasure import erase_users
from topicworks.plans.users.views import build_user_overview, with_balance
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.stored import write_version
from topicworks.sources.topics import keyed, table_path, load_topic


def orders_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the user's account balance as of the order timestamp."""
    orders = valid_orders(keyed(load_topic(spark, data_dir, "order_topic")))
    movements = valid_movements(load_topic(spark, data_dir, "bank_topic"))
    return with_balance(orders, movements).select(
        *POSITION_COLUMNS, "msg_key", "order_id", "amount", "movements", "balance_then"
    )


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current profile, colour, balance and order totals."""
    return build_user_overview(
        active_profiles(last_records(load_topic(spark, data_dir, "profile_topic"))),
        latest_user_colours(parse_lines(load_topic(spark, data_dir, "colour_topic"))),
        account_balances(valid_movements(load_topic(spark, data_dir, "bank_topic"))),
        valid_orders(keyed(load_topic(spark, data_dir, "order_topic"))),
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite five topics, excluding users whose latest profile record is a tombstone."""
    scratch_dir = scratch_folder(spark, "erasure")
    tombstones = last_records(load_topic(spark, data_dir, "profile_topic")).where(
        F.isnull("msg_value")
    )
    write_version(
        tombstones.select(F.col("msg_key").alias("user_id")), f"{scratch_dir}/users"
    )
    return erase_users(
        spark,
        users=f"{scratch_dir}/users",
        profiles=table_path(data_dir, "profile_topic"),
        movements=table_path(data_dir, "bank_topic"),
        orders=table_path(data_dir, "order_topic"),
        payments=table_path(data_dir, "payment_topic"),
        lines=table_path(data_dir, "colour_topic"),
        output=f"{scratch_dir}/cleaned",
    )
