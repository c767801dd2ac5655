"""Kafka connector tests that run without a broker. All addresses are placeholders."""

import pytest

from tests.support import (
    START,
    Record,
    create_df,
    create_records_df,
    collect_sorted_rows,
)
from topicworks.sources import kafka


def test_url_is_parsed_into_connector_options():
    location = "kafka://one.test:9093,two.test:9093/payments?startingOffsets=latest"
    assert kafka.reader_options(location) == {
        "kafka.bootstrap.servers": "one.test:9093,two.test:9093",
        "kafka.isolation.level": "read_committed",
        "subscribe": "payments",
        "startingOffsets": "latest",
    }
    assert kafka.writer_options("kafka://one.test:9093/paid")["topic"] == "paid"


@pytest.mark.parametrize(
    "location", ["kafka://one.test:9093", "kafka:///paid", "/data/paid"]
)
def test_url_requires_broker_and_topic(location):
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        kafka.writer_options(location)


def test_from_kafka_converts_connector_rows_to_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = create_df(spark, schema, [("é".encode(), None, "t", 3, 7, START)])
    assert collect_sorted_rows(kafka.from_kafka(kafka_df)) == [(3, 7, START, "é", None)]


def test_to_kafka_sorts_records_by_offset_per_key(spark):
    updates = [
        Record("ann", str(offset), msg_offset=offset) for offset in (5, 1, 4, 2, 3)
    ]
    output_rows = kafka.to_kafka(create_records_df(spark, *updates)).collect()
    assert [row.value for row in output_rows] == ["1", "2", "3", "4", "5"]


def test_changelog_and_unordered_modes_avoid_hot_key_bottleneck(spark):
    updates = [
        Record("ann", str(offset), msg_offset=offset) for offset in (5, 1, 4, 2, 3)
    ]
    records_df = create_records_df(spark, *updates).repartition(3)
    assert collect_sorted_rows(kafka.to_kafka(records_df, changelog=True)) == [
        ("ann", "5")
    ]
    partition_ids_df = kafka.to_kafka(records_df, ordered=False).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(collect_sorted_rows(partition_ids_df))) > 1
