"""Aggregate reports over decoded orders and payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import TIME_ORDER
from topicworks.functions.clock import millis_between, utc_day
from topicworks.operators.tables import latest
from topicworks.plans.orders.matching import last_paid_versions
from topicworks.plans.orders.records import METADATA_COLUMNS, is_paid
from topicworks.sources.scratch import materialize

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def order_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the latest version and latest payment status of each order."""
    order_summary = orders.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        latest(["user_id", "amount"], TIME_ORDER).alias("version"),
    )
    payment_summary = payments.groupBy("order_id").agg(
        F.count("*").alias("reports"),
        latest(["status", "msg_ts"], TIME_ORDER).alias("report"),
        F.min(F.when(is_paid(), F.col("msg_ts"))).alias("first_paid_ts"),
    )
    return order_summary.join(payment_summary, "order_id", "left").select(
        "order_id",
        "versions",
        "version.*",
        F.zeroifnull("reports").alias("reports"),
        "report.status",
        F.col("report.msg_ts").alias("status_ts"),
        "first_paid_ts",
    )


def daily_revenue(priced_orders: DataFrame, paid_reports: DataFrame) -> DataFrame:
    """Aggregate paid revenue and discounts by day and profile, counting each order once."""
    orders = materialize(
        priced_orders.select(
            *METADATA_COLUMNS, "order_id", "profile", "gross", "discount"
        )
    )
    return (
        last_paid_versions(orders, paid_reports)
        .groupBy(utc_day("msg_ts").alias("order_day"), "profile")
        .agg(
            F.count("*").alias("paid_orders"),
            F.count_distinct("msg_key").alias("buyers"),
            F.sum("gross").alias("gross"),
            F.sum("discount").alias("discount_total"),
            F.sum(F.col("gross") - F.col("discount")).alias("net"),
            F.count_if(F.col("gross") < F.col("discount")).alias("negative_orders"),
        )
    )


def best_sellers(orders: DataFrame, paid_reports: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` products by paid units, breaking ties by product name ascending."""
    rank_window = Window.partitionBy("order_day").orderBy(F.desc("units"), "product")
    return (
        last_paid_versions(
            orders.select(*METADATA_COLUMNS, "order_id", "products"), paid_reports
        )
        .withColumn("product", F.explode("products"))
        .groupBy(utc_day("msg_ts").alias("order_day"), "product")
        .agg(F.count("*").alias("units"), F.count_distinct("msg_key").alias("buyers"))
        .withColumn("product_rank", F.row_number().over(rank_window))
        .where(F.col("product_rank") <= top_n)
        .select("order_day", "product_rank", "product", "units", "buyers")
    )


def delay_quantiles(orders: DataFrame, paid_reports: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the delay from an order's first record to its first PAID report."""
    order_times = orders.groupBy("order_id").agg(F.min("msg_ts").alias("placed"))
    payment_times = paid_reports.groupBy("order_id").agg(
        F.min("msg_ts").alias("settled")
    )
    delays = F.percentile_approx(
        millis_between("placed", "settled"),
        list(DELAY_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    quantiles = [
        F.col("delays")[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        order_times.join(payment_times, "order_id")
        .groupBy(utc_day("placed").alias("order_day"))
        .agg(F.count("*").alias("paid_orders"), delays.alias("delays"))
        .select("order_day", "paid_orders", *quantiles)
    )
