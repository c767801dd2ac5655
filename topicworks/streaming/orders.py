"""Streaming jobs over orders: fan-out, enrichment and demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA
from topicworks.functions.clock import GRACE_PERIOD, HOUR, format_interval, period_start
from topicworks.operators.records import with_positions
from topicworks.operators.tables import sum_by
from topicworks.payloads import ORDER
from topicworks.plans.orders.pricing import with_profile
from topicworks.plans.orders.records import (
    filter_expensive_orders,
    product_lists,
    explode_products,
    valid_orders,
)
from topicworks.sources.scratch import cached
from topicworks.sources.stored import BatchLog, MergedTable
from topicworks.sources.topics import keyed, stream_topic
from topicworks.streaming.deferred import JoinSpec, deferred_join
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.sinks import merge_into_table

PROFILED_ORDERS = "orders-with-profile"
PROFILED_ORDER_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_key string, msg_ts timestamp, order_id string, "
    "amount double, profile string"
)
PRODUCT_SCHEMA = f"{ENVELOPE_SCHEMA}, source_offset bigint, product_index int"
DEMAND_SCHEMA = (
    "period_start timestamp, product string, units bigint, order_records bigint"
)
DEMAND_PERIOD = HOUR
DEMAND_SLIDE = timedelta(minutes=15)


def stream_order_fanout(
    spark: SparkSession, *, orders: str, output: str, progress: str
) -> StreamJob:
    """Fan orders out to the `expensive`, `lists` and `products` topics under `output` in one read.

    Records keep the source order's partition and offset, except that products get new offsets.
    """
    expensive_topic = BatchLog(spark, f"{output}/expensive", ENVELOPE_SCHEMA)
    lists_topic = BatchLog(spark, f"{output}/lists", ENVELOPE_SCHEMA)
    products_topic = BatchLog(spark, f"{output}/products", PRODUCT_SCHEMA)

    def fan_out(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            exploded = explode_products(batch_df).withColumnRenamed(
                "msg_offset", "source_offset"
            )
            sort_columns = ["source_offset", "product_index"]
            products = with_positions(
                exploded, sort_columns, batch_id, partition=F.col("msg_partition")
            )
            for topic, df, value in (
                (expensive_topic, filter_expensive_orders(batch_df), ORDER.encode()),
                (lists_topic, product_lists(batch_df), F.to_json("products")),
                (products_topic, products, F.col("product")),
            ):
                topic.append(df.withColumn("msg_value", value), batch_id)

    orders_df = valid_orders(stream_topic(spark, orders))
    return StreamJob(spark, progress, {"fan-out": foreach_batch(orders_df, fan_out)})


def stream_orders_with_profile(
    spark: SparkSession,
    *,
    orders: str,
    profiles: str,
    output: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
) -> StreamJob:
    """Append each order, with the profile in force at its time, to `<output>/orders-with-profile`.

    An order waits out the grace, because a change that precedes it may still be on its way.
    """
    spec = JoinSpec(
        key="msg_key",
        read_facts=lambda records: valid_orders(keyed(records)).drop(
            "user_id", "products"
        ),
        read_context=keyed,
        reach=timedelta(0),
        decide=with_profile,
    )
    return deferred_join(
        stream_topic(spark, orders),
        stream_topic(spark, profiles),
        spec,
        output=BatchLog(spark, f"{output}/{PROFILED_ORDERS}", PROFILED_ORDER_SCHEMA),
        progress=progress,
        grace=grace,
    )


def demand_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by `stream_product_demand`."""
    merge = sum_by("period_start", "product")
    return MergedTable(spark, f"{output}/product-demand", DEMAND_SCHEMA, merge)


def stream_product_demand(
    spark: SparkSession, *, orders: str, output: str, progress: str
) -> StreamJob:
    """Maintain hourly demand per product in `<output>/product-demand`.

    The one-hour window slides every fifteen minutes, so each order falls into four windows.
    """
    orders_df = valid_orders(stream_topic(spark, orders)).select("msg_ts", "products")
    writer = merge_into_table(orders_df, demand_table(spark, output), product_demand)
    return StreamJob(spark, progress, {"count": writer})


def product_demand(orders: DataFrame) -> DataFrame:
    """Count units and order records per product and sliding window.

    Pre-aggregates by slide interval so that only counts are replicated across overlapping windows.
    """
    is_duplicate = F.get("sorted", F.col("place") - 1).eqNullSafe(F.col("product"))
    window = F.window(
        "step", format_interval(DEMAND_PERIOD), format_interval(DEMAND_SLIDE)
    )
    return (
        orders.withColumn("sorted", F.sort_array("products"))
        .select("*", F.posexplode("sorted").alias("place", "product"))
        .groupBy(period_start("msg_ts", DEMAND_SLIDE).alias("step"), "product")
        .agg(
            F.count("*").alias("units"),
            F.count_if(~is_duplicate).alias("order_records"),
        )
        .groupBy(window["start"].alias("period_start"), "product")
        .agg(
            F.sum("units").alias("units"), F.sum("order_records").alias("order_records")
        )
    )
