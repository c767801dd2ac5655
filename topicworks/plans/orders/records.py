"""Order and payment decoding, and stateless order transformations. All support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.operators.decode import decode_valid
from topicworks.payloads import ORDER, PAYMENT

# The exclusive threshold for expensive orders, and the only status that marks an order as paid.
EXPENSIVE_ABOVE = 1000
PAID = "PAID"

# Source metadata carried over to every record derived from an order.
METADATA_COLUMNS = (*POSITION_COLUMNS, "msg_key", "msg_ts")


def valid_orders(records: DataFrame) -> DataFrame:
    """Decode valid orders, including those with a null key."""
    return decode_valid(records, ORDER).select(*METADATA_COLUMNS, *ORDER.columns)


def valid_payments(records: DataFrame) -> DataFrame:
    """Decode valid payment reports. `order_id` comes from the record key, so it may be null."""
    return decode_valid(records, PAYMENT).select(
        *POSITION_COLUMNS, "msg_ts", F.col("msg_key").alias("order_id"), "status"
    )


def is_paid() -> Column:
    """Return a predicate that is true when the status is exactly PAID."""
    return F.col("status") == PAID


def paid_reports(records: DataFrame) -> DataFrame:
    """Decode valid payment reports with status PAID."""
    # Prefilter to avoid parsing: a matching payload must contain a literal PAID or a Unicode escape.
    value = F.col("msg_value")
    might_be_paid = value.contains(PAID) | value.contains("\\u")
    return valid_payments(records.where(might_be_paid)).where(is_paid())


def filter_expensive_orders(
    orders: DataFrame, threshold: float = EXPENSIVE_ABOVE
) -> DataFrame:
    """Return the orders whose amount is strictly greater than `threshold`."""
    return orders.where(F.col("amount") > threshold)


def product_lists(orders: DataFrame) -> DataFrame:
    """Select each order's product list and source metadata."""
    return orders.select(*METADATA_COLUMNS, "products")


def explode_products(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per product with its list index, keeping duplicates."""
    return orders.select(
        *METADATA_COLUMNS, F.posexplode("products").alias("product_index", "product")
    )
