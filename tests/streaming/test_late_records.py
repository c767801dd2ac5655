"""Tests for output timing, state eviction and late-record handling in stateful streaming jobs."""

import threading
from dataclasses import replace

import pytest

from tests.support import Record, timestamp_at, order, make_payment, collect_sorted_rows
from topicworks.settings import COMPACT_EVERY, IDLE_SECONDS, configured
from topicworks.sources.stored import read_table
from topicworks.sources.topics import read_topic
from topicworks.streaming.grace_join import stream_grace_join
from topicworks.streaming.orders import stream_orders_with_profile
from topicworks.streaming.payments import stream_clean_payments, stream_payment_timeouts


@pytest.fixture(autouse=True)
def forgetting_at_every_batch(spark):
    with configured(spark, {COMPACT_EVERY.name: 1}):
        yield


def read_order_ids(spark, location):
    return [
        order_id
        for (order_id,) in collect_sorted_rows(
            read_table(spark, location, "order_id string")
        )
    ]


def test_order_is_buffered_until_delayed_profile_change_arrives(
    spark, topic, output, progress
):
    orders = topic("orders", order("ann", "early", time=timestamp_at(hours=2)))
    profiles = topic("profiles", Record("ann", "gold"))
    inputs = {"orders": orders.location, "profiles": profiles.location}

    def create_job():
        return stream_orders_with_profile(
            spark, **inputs, output=output, progress=progress
        )

    def read_enriched_orders():
        schema = "order_id string, profile string"
        return collect_sorted_rows(
            read_table(spark, f"{output}/orders-with-profile", schema)
        )

    create_job().catch_up()
    assert read_enriched_orders() == []

    orders.send(order("ann", "newest", time=timestamp_at(days=2)))
    profiles.send(
        Record("ann", "bronze", timestamp_at(days=2)),
        Record("ann", "silver", timestamp_at(hours=1)),
    )
    create_job().catch_up()
    assert read_enriched_orders() == [("early", "silver")]

    create_job().finish()
    assert read_enriched_orders() == [("early", "silver"), ("newest", "bronze")]
    with pytest.raises(RuntimeError, match="takes no more input"):
        create_job().catch_up()


def test_late_orders_are_still_checked_for_payment_timeout(
    spark, topic, output, progress
):
    orders = topic(
        "orders",
        order("a", "unpaid"),
        order("a", "waiting", time=timestamp_at(days=40)),
    )
    payments = topic(
        "payments",
        make_payment("late but paid"),
        Record(None, None, timestamp_at(days=40)),
    )
    options = {"orders": orders.location, "payments": payments.location}

    stream_payment_timeouts(
        spark, **options, output=output, progress=progress
    ).catch_up()
    orders.send(order("a", "late but paid"), order("a", "late and unpaid"))
    stream_payment_timeouts(
        spark, **options, output=output, progress=progress
    ).catch_up()

    assert read_order_ids(spark, f"{output}/payment-timeouts") == [
        "late and unpaid",
        "unpaid",
    ]
    assert read_order_ids(spark, f"{progress}/waiting/table") == ["waiting"]


@pytest.mark.parametrize(("idle_seconds", "decided"), [(3600, []), (0, ["unpaid"])])
def test_watermark_waits_for_slowest_partition_unless_idle(
    spark, topic, output, progress, idle_seconds, decided
):
    orders = topic("orders")
    payments = topic("payments", make_payment("other", partition=1))
    options = {"orders": orders.location, "payments": payments.location}
    with configured(spark, {IDLE_SECONDS.name: idle_seconds}):
        stream_payment_timeouts(
            spark, **options, output=output, progress=progress
        ).catch_up()
        orders.send(
            order("a", "unpaid"), order("a", "newest", time=timestamp_at(days=9))
        )
        payments.send(make_payment("newest", time=timestamp_at(days=9)))
        stream_payment_timeouts(
            spark, **options, output=output, progress=progress
        ).catch_up()
    assert read_order_ids(spark, f"{output}/payment-timeouts") == decided


def test_empty_partition_does_not_block_state_eviction(spark, topic, output, progress):
    orders = topic(
        "orders", order("a", "old"), order("a", "new", time=timestamp_at(days=9))
    )
    options = {"orders": orders.location, "payments": topic("payments").location}
    with configured(spark, {IDLE_SECONDS.name: 0}):
        for _ in range(2):
            stream_grace_join(
                spark, **options, output=output, progress=progress
            ).catch_up()
            orders.send(Record(None, None, timestamp_at(days=9)))
    assert read_order_ids(spark, f"{progress}/waiting/table") == ["new"]


def test_running_job_calls_settle_after_each_iteration(spark, topic, output, progress):
    inputs = {
        "orders": topic(
            "orders", order("a", "unpaid"), Record(None, None, timestamp_at(days=2))
        ).location,
        "payments": topic(
            "payments", Record(None, None, timestamp_at(days=2))
        ).location,
    }
    job = stream_payment_timeouts(spark, **inputs, output=output, progress=progress)
    shutdown = threading.Event()
    replace(job, settle=lambda: (job.settle(), shutdown.set())).run(shutdown)
    assert read_order_ids(spark, f"{output}/payment-timeouts") == ["unpaid"]


def test_grace_join_evaluates_lateness_per_partition(spark, topic, output, progress):
    cutoff = timestamp_at(days=9)
    before_cutoff = timestamp_at(days=9, milliseconds=-1)
    orders = topic(
        "orders",
        order("a", "forgotten"),
        *(
            order("a", order_id, time=cutoff)
            for order_id in ("on the edge", "too late", "slow partition")
        ),
        order("a", "clock", time=cutoff, partition=1),
    )
    payments = topic(
        "payments",
        Record(None, None, timestamp_at(days=10)),
        Record(None, None, cutoff, 1),
    )
    options = {
        "orders": orders.location,
        "payments": payments.location,
        "partitions": 2,
    }

    stream_grace_join(spark, **options, output=output, progress=progress).catch_up()
    payments.send(
        make_payment("on the edge", time=cutoff),
        make_payment("too late", time=before_cutoff),
        make_payment("slow partition", time=before_cutoff, partition=1),
    )
    stream_grace_join(spark, **options, output=output, progress=progress).catch_up()

    assert read_order_ids(spark, f"{output}/order-payment-pairs") == [
        "on the edge",
        "slow partition",
    ]
    assert collect_sorted_rows(read_topic(spark, f"{output}/too-late"), "msg_key") == [
        ("too late",)
    ]
    buffered_order_ids = read_order_ids(spark, f"{progress}/waiting/table")
    assert buffered_order_ids == ["clock", "on the edge", "slow partition", "too late"]


def test_duplicate_payments_are_dropped_even_after_state_eviction(
    spark, topic, output, progress
):
    records = [
        make_payment("old"),
        make_payment("new", time=timestamp_at(days=5)),
        make_payment("new", "paid", timestamp_at(days=5)),
    ]
    payments = topic("payments")
    for _ in range(2):
        payments.send(*records, *records)
        locations = {
            "payments": payments.location,
            "output": output,
            "progress": progress,
        }
        stream_clean_payments(spark, **locations).catch_up()
        clean_df = read_topic(spark, f"{output}/clean-payments")
        assert collect_sorted_rows(clean_df, "msg_offset") == [(0,), (1,), (2,)]
    assert (
        collect_sorted_rows(read_topic(spark, f"{progress}/seen/table"), "msg_key")
        == [("new",)] * 2
    )
    assert (
        collect_sorted_rows(
            read_topic(spark, f"{output}/clean-payments-too-late"), "msg_key"
        )
        == [("old",)] * 2
    )
