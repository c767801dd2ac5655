"""Tests for stateless streaming jobs that forward records."""

from pathlib import Path

import pytest

from tests.support import (
    Record,
    timestamp_at,
    get_ordered_values_by_key,
    order,
    collect_sorted_rows,
)
from topicworks.settings import configured
from topicworks.sources.topics import read_topic
from topicworks.streaming.orders import stream_order_fanout
from topicworks.streaming.topics import stream_archive


def test_fanout_branches_preserve_order_key_and_timestamp(
    spark, topic, output, progress
):
    later_ts = timestamp_at(hours=1)
    orders = topic(
        "orders",
        order("ann", "dear", 1000.5, later_ts, products=["jam", "jam"]),
        order(None, "on the threshold", 1000, products=[]),
    )
    stream_order_fanout(
        spark, orders=orders.location, output=output, progress=progress
    ).catch_up()

    def read_branch(name):
        return collect_sorted_rows(
            read_topic(spark, f"{output}/{name}"), "msg_key", "msg_ts", "msg_value"
        )

    expensive_payload = (
        '{"orderId":"dear","userId":"ann","products":["jam","jam"],"amount":1000.5}'
    )
    assert read_branch("expensive") == [("ann", later_ts, expensive_payload)]
    assert read_branch("lists") == [
        (None, timestamp_at(), "[]"),
        ("ann", later_ts, '["jam","jam"]'),
    ]
    assert read_branch("products") == [("ann", later_ts, "jam")] * 2
    assert get_ordered_values_by_key(read_topic(spark, f"{output}/products")) == {
        "ann": ["jam", "jam"]
    }


def test_archive_is_partitioned_by_topic_and_utc_day(spark, topic, output, progress):
    inputs = {
        "orders": topic(
            "orders", Record("", None, timestamp_at(milliseconds=-1))
        ).location,
        "payments": topic("payments", Record(None, "")).location,
    }
    stream_archive(spark, **inputs, output=output, progress=progress).catch_up()
    archive_dir = Path(output, "archive")
    assert sorted(
        str(path.relative_to(archive_dir)) for path in archive_dir.glob("topic=*/*")
    ) == [
        "topic=order_topic/record_day=2025-03-07",
        "topic=payment_topic/record_day=2025-03-08",
    ]
    assert collect_sorted_rows(
        read_topic(spark, str(archive_dir)), "msg_key", "msg_value"
    ) == [(None, ""), ("", None)]


@pytest.mark.parametrize(("file_bytes", "is_split"), [("64m", False), ("1k", True)])
def test_daily_file_count_depends_on_data_size_not_input_task_count(
    spark, topic, output, progress, file_bytes, is_split
):
    orders = topic("orders")
    for _ in range(6):
        orders.send(*(order("ann", f"o{i}") for i in range(300)))
    inputs = {"orders": orders.location, "payments": topic("payments").location}
    partition_conf = {
        "spark.sql.files.minPartitionNum": 6,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes,
    }
    with configured(spark, partition_conf):
        stream_archive(spark, **inputs, output=output, progress=progress).catch_up()
    assert (len(list(Path(output, "archive").rglob("*.parquet"))) > 1) == is_split
    assert read_topic(spark, f"{output}/archive").count() == 1800
