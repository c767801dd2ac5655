"""Tests for the persisted buffer used to join orders with payments."""

import pytest

from tests.support import (
    timestamp_at,
    create_df,
    collect_sorted_rows,
    count_scanned_rows,
)
from topicworks.settings import COMPACT_EVERY, configured
from topicworks.sources.stored import MergedTable
from topicworks.sources.topics import union_topics
from topicworks.streaming.waiting import JOIN_BUFFER_SCHEMA, JoinBuffer

SCHEMA = "msg_partition int, msg_offset bigint, msg_ts timestamp, order_id string, status string"


def create_payments_df(spark, *order_ids, first_offset=0):
    indexed_ids = enumerate(order_ids, first_offset)
    return create_df(
        spark,
        SCHEMA,
        [
            (0, offset, timestamp_at(), order_id, "PAID")
            for offset, order_id in indexed_ids
        ],
    )


def test_each_join_side_scans_only_its_own_records(spark, progress):
    records_df = create_payments_df(spark, *map(str, range(100)))
    pairs_df = JoinBuffer(spark, progress).match(
        records_df, records_df, 0, oldest_admitted=0
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        assert len(pairs_df.collect()) == 100
    assert count_scanned_rows(pairs_df) == 200


@pytest.mark.parametrize("compact_every", [3, 16])
def test_join_handles_unpartitioned_empty_and_one_sided_batches(
    spark, progress, compact_every
):
    first_batch = {
        "orders": create_payments_df(spark, "twice", "twice", None),
        "payments": create_payments_df(spark, "", None),
    }
    unpartitioned_table = MergedTable(
        spark, f"{progress}/waiting", JOIN_BUFFER_SCHEMA, key="order_id"
    )
    unpartitioned_table.apply(union_topics(first_batch), 0)
    with configured(spark, {COMPACT_EVERY.name: compact_every}):
        join_buffer = JoinBuffer(spark, progress)

    def match_batch(batch_id, orders=(), payments=()):
        input_dfs = [
            create_payments_df(spark, *ids, first_offset=10 * batch_id)
            for ids in (orders, payments)
        ]
        pairs_df = join_buffer.match(*input_dfs, batch_id, oldest_admitted=0)
        return collect_sorted_rows(
            pairs_df, "order_id", "order_offset", "payment_offset"
        )

    assert match_batch(1) == []
    assert match_batch(2, orders=["", "later", None]) == [("", 20, 0)]
    assert match_batch(3, payments=["twice", "later", None]) == [
        ("later", 21, 31),
        ("twice", 0, 30),
        ("twice", 1, 30),
    ]
