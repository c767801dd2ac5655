"""Order amendments, reversals and status changes. The paid-orders topic never retracts a record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS, TIME_ORDER
from topicworks.operators.markov import count_transitions
from topicworks.operators.tables import latest_by_key, with_previous
from topicworks.plans.orders.matching import last_paid_versions
from topicworks.sources.scratch import materialize

# Statuses that reverse a payment.
REVERSAL_STATUSES = ("REFUNDED", "CANCELLED")


def find_amendments(orders: DataFrame) -> DataFrame:
    """Return records whose amount or product list differs from the order's previous version."""
    old_amount = F.col("previous.amount")
    old_products = F.col("previous.products")
    return (
        with_previous(orders, "order_id", TIME_ORDER, ["amount", "products"])
        .where((F.col("amount") != old_amount) | (F.col("products") != old_products))
        .select(
            *POSITION_COLUMNS,
            "msg_ts",
            "order_id",
            "amount",
            (F.col("amount") - old_amount).alias("amount_change"),
            F.sort_array(F.array_except("products", old_products)).alias(
                "products_added"
            ),
            F.sort_array(F.array_except(old_products, "products")).alias(
                "products_removed"
            ),
        )
    )


def find_reversals(
    priced_orders: DataFrame, paid_reports: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the last published version of each order whose latest payment status is a reversal."""
    orders = materialize(
        priced_orders.select(
            *POSITION_COLUMNS, "msg_ts", "order_id", "user_id", "amount"
        )
    )
    reversals = (
        latest_by_key(payments, "order_id", TIME_ORDER)
        .where(F.col("status").isin(*REVERSAL_STATUSES))
        .select("order_id", "status", F.col("msg_ts").alias("reversed_ts"))
    )
    published = last_paid_versions(orders, paid_reports).withColumnRenamed(
        "msg_ts", "order_ts"
    )
    return published.join(reversals, "order_id").drop(*POSITION_COLUMNS)


def status_transitions(payments: DataFrame) -> DataFrame:
    """Return the frequency and mean duration of transitions between an order's payment statuses."""
    return count_transitions(payments, "order_id", "status").withColumnsRenamed(
        {
            "state": "from_status",
            "next_state": "to_status",
            "keys": "orders",
            "chance": "share",
        }
    )
