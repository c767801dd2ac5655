import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import examples
from tests.streaming.faults import crash_after_every_write
from tests.support import (
    Record,
    timestamp_at,
    get_ordered_values_by_key,
    make_discount,
    order,
    make_payment,
    collect_sorted_rows,
)
from topicworks.plans.orders.jobs import publish_paid_orders
from topicworks.settings import COMPACT_EVERY, configured
from topicworks.sources.stored import read_table
from topicworks.sources.topics import read_topic
from topicworks.streaming.job import StreamJob
from topicworks.streaming.paid_orders import (
    paid_order_table,
    stream_paid_order_table,
    stream_paid_orders,
)
from topicworks.streaming.waiting import JoinBuffer


class PaidOrdersHarness:
    """Manage the four input topics of a paid-orders job and restart the job for each test step."""

    def __init__(self, spark, topic, output, progress):
        self.topics = {name: topic(name) for name in examples.PAID_ORDER_INPUTS}
        inputs = {name: folder.location for name, folder in self.topics.items()}
        locations = inputs | {"output": output, "progress": progress}
        self._restart = partial(stream_paid_orders, spark, **locations)
        self._read = lambda: read_topic(spark, f"{output}/paid-orders")

    def receive(self, **records_by_topic):
        for name, records in records_by_topic.items():
            self.topics[name].send(*records)
        return self._restart().catch_up()

    def paid_orders(self):
        get_ordered_values_by_key(self._read())
        return collect_sorted_rows(self._read(), "msg_key", "msg_value", "msg_ts")


def test_stream_output_matches_backfill(spark, topic, output, progress):
    harness = PaidOrdersHarness(spark, topic, output, progress)
    harness.receive(**examples.PAID_ORDER_INPUTS)
    assert harness.paid_orders() == examples.PAID_ORDERS


def test_each_topic_is_read_once(spark, topic, output, progress, monkeypatch):
    batches = []
    original_catch_up = StreamJob.catch_up

    def capture_batch_progress(job):
        for query in original_catch_up(job).values():
            batches.extend(query.recentProgress)

    monkeypatch.setattr(StreamJob, "catch_up", capture_batch_progress)
    PaidOrdersHarness(spark, topic, output, progress).receive(
        **examples.PAID_ORDER_INPUTS
    )
    sent_count = sum(map(len, examples.PAID_ORDER_INPUTS.values()))
    assert sum(batch.numInputRows for batch in batches) == sent_count


def test_pricing_does_not_recompute_buyer_keys(
    spark, topic, output, progress, written_plans
):
    PaidOrdersHarness(spark, topic, output, progress).receive(
        **examples.PAID_ORDER_INPUTS
    )
    plan = written_plans[f"{progress}/waiting/changes/batch=0"]
    # The subplan for the broadcast keys should have no shuffle or aggregation above its first scan.
    (buyer_keys_plan,) = re.findall(
        r"BroadcastExchange.*\n(.*msg_key[\s\S]*?Scan)", plan
    )
    assert "Exchange" not in buyer_keys_plan and "Aggregate" not in buyer_keys_plan


@pytest.mark.usefixtures("at_any_size")
def test_drops_null_key_orders_and_keeps_duplicates(spark, topic, output, progress):
    harness = PaidOrdersHarness(spark, topic, output, progress)
    harness.receive(
        profiles=[Record(None, "gold"), Record("", "gold"), Record("", "gold")],
        discounts=[make_discount("gold", 10), make_discount(None, 50)],
        orders=[
            order(None, "unkeyed"),
            order("", "resent"),
            order("", "resent"),
            Record("", None),
        ],
    )
    harness.receive(
        payments=[make_payment("unkeyed"), make_payment("resent"), make_payment(None)]
    )
    assert (
        harness.paid_orders()
        == [examples.make_paid_order("resent", "", 90.0, timestamp_at())] * 2
    )


def test_buffered_orders_are_evicted_after_grace_period(spark, topic, output, progress):
    harness = PaidOrdersHarness(spark, topic, output, progress)
    order_times = {
        "old": timestamp_at(hours=23),
        "in grace": timestamp_at(hours=24),
        "new": timestamp_at(hours=48),
    }
    harness.receive(
        profiles=[Record("ann", "gold")],
        discounts=[make_discount("gold", 1)],
        orders=[
            order("ann", order_id, time=time) for order_id, time in order_times.items()
        ],
        payments=[make_payment("new", time=order_times["new"])],
    )
    with configured(spark, {COMPACT_EVERY.name: 1}):
        harness.receive(
            payments=[
                make_payment(order_id, time=order_times[order_id])
                for order_id in ("old", "in grace")
            ]
        )
    assert [key for key, _, _ in harness.paid_orders()] == ["in grace", "new"]
    assert collect_sorted_rows(
        read_topic(spark, f"{output}/paid-orders-too-late"), "msg_key"
    ) == [("old",)]
    buffered_df = read_table(spark, f"{progress}/waiting/table", "order_id string")
    assert collect_sorted_rows(buffered_df) == [("in grace",), ("new",), ("new",)]


def test_lookup_table_updates_do_not_reprice_existing_orders(
    spark, topic, output, progress
):
    harness = PaidOrdersHarness(spark, topic, output, progress)
    harness.receive(
        profiles=[Record("ann", "gold")],
        discounts=[make_discount("gold", 10)],
        orders=[order("ann", "first"), order("bob", "before any profile")],
    )
    harness.receive(
        profiles=[Record("bob", "gold")],
        discounts=[make_discount("gold", 30)],
        orders=[order("ann", "second")],
        payments=[
            make_payment("first"),
            make_payment("second"),
            make_payment("before any profile"),
        ],
    )
    assert harness.paid_orders() == [
        examples.make_paid_order("first", "ann", 90.0, timestamp_at()),
        examples.make_paid_order("second", "ann", 70.0, timestamp_at()),
    ]


@pytest.mark.parametrize("compact_every", [1, 16])
def test_old_order_joins_historical_profile_after_crashes_and_compaction(
    spark, topic, output, progress, compact_every
):
    harness = PaidOrdersHarness(spark, topic, output, progress)
    with configured(spark, {COMPACT_EVERY.name: compact_every}):
        harness.receive(
            profiles=[
                Record("ann", "trial"),
                Record("ann", "gold", timestamp_at(days=1)),
            ],
            discounts=[make_discount("trial", 1), make_discount("gold", 10)],
            orders=[order("ann", "new", time=timestamp_at(days=40))],
        )
        harness.topics["profiles"].send(
            Record("ann", None, timestamp_at(days=40, minutes=1))
        )
        harness.topics["orders"].send(order("ann", "old"))
        harness.topics["payments"].send(
            make_payment("old"), make_payment("new", time=timestamp_at(days=40))
        )
        crash_after_every_write(harness.receive)
    assert harness.paid_orders() == [
        examples.make_paid_order("new", "ann", 90.0, timestamp_at(days=40)),
        examples.make_paid_order("old", "ann", 99.0, timestamp_at()),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_join_splits_skewed_order_id_and_timestamp_across_tasks(spark, progress):
    def generate_records(count, order_id):
        return spark.range(count, numPartitions=4).select(
            F.lit(0).alias("msg_partition"),
            F.col("id").alias("msg_offset"),
            F.lit(timestamp_at()).alias("msg_ts"),
            order_id.cast("string").alias("order_id"),
        )

    orders_df = generate_records(
        60_000, F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    payments_df = generate_records(60_000, F.col("id")).withColumn(
        "status", F.lit("PAID")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with configured(spark, skew_join_conf):
        pairs_df = JoinBuffer(spark, progress).match(
            orders_df, payments_df, 0, oldest_admitted=0
        )
        matched_rows = collect_sorted_rows(
            pairs_df.select("order_offset", "order_id", F.spark_partition_id())
        )
    assert [offset for offset, _, _ in matched_rows] == list(range(60_000))
    assert (
        len(
            {
                partition_id
                for _, order_id, partition_id in matched_rows
                if order_id == "0"
            }
        )
        > 1
    )


def test_consumer_reads_only_new_records_after_republish(
    spark, topic, output, progress
):
    topics = {
        name: topic(name, *records)
        for name, records in examples.PAID_ORDER_INPUTS.items()
    }
    locations = {
        "paid_orders": f"{output}/paid-orders",
        "output": output,
        "progress": progress,
    }

    def publish_and_consume():
        inputs = {name: folder.location for name, folder in topics.items()}
        records = collect_sorted_rows(
            publish_paid_orders(spark, **inputs, output=output)
        )
        job = stream_paid_order_table(spark, **locations)
        return records, sum(
            batch.numInputRows for batch in job.catch_up()["upsert"].recentProgress
        )

    initial_records, consumed_count = publish_and_consume()
    assert (consumed_count, publish_and_consume()) == (4, (initial_records, 0))
    topics["orders"].send(order("ann", "paid twice", 60, timestamp_at(seconds=50)))
    updated_records, consumed_count = publish_and_consume()
    assert consumed_count == 1 and set(initial_records) < set(updated_records)
    paid_order_df = (
        paid_order_table(spark, output).read().where("msg_key = 'paid twice'")
    )
    assert collect_sorted_rows(
        paid_order_df, "msg_key", "msg_value", "msg_ts", "records"
    ) == [
        (
            *examples.make_paid_order(
                "paid twice", "ann", 10.0, timestamp_at(seconds=100)
            ),
            3,
        )
    ]
