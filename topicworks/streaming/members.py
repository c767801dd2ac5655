"""Incremental counts of changelog keys, grouped by their current value.

Streaming aggregations do not support retractions, so the latest record per key is kept in a state
table, where each micro-batch looks up only the values it replaces.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA
from topicworks.operators.records import with_update_positions, to_text_record
from topicworks.operators.tables import latest_by_key, sum_by, drop_tombstones
from topicworks.sources.stored import BatchLog, MergedTable

_COUNT_SCHEMA = "value string, members bigint"


def make_member_counter(
    spark: SparkSession, topic: str, progress: str, order: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Return a handler for micro-batches of keyed records that publishes the affected counts.

    Each key counts towards its latest value by `order`; tombstones are not counted. A value is
    published when first seen, even if its count is zero at the end of that batch.
    """
    get_latest_records = partial(latest_by_key, key="msg_key", order=order)
    members = MergedTable(
        spark, f"{progress}/members", ENVELOPE_SCHEMA, get_latest_records, key="msg_key"
    )
    counts = MergedTable(
        spark, f"{progress}/counts", _COUNT_SCHEMA, sum_by("value"), key="value"
    )
    changelog = BatchLog(spark, topic, ENVELOPE_SCHEMA)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        members.apply(batch_df, batch_id)
        updates = members.changes.read([batch_id])
        before = members.look_up(updates, before=batch_id).join(
            updates, "msg_key", "left_semi"
        )
        # A stale record does not replace the stored one, so the retraction and addition cancel out.
        after = get_latest_records(before.unionByName(updates))
        counts.apply(
            _to_member_deltas(before, -1)
            .union(_to_member_deltas(after, 1))
            .union(_to_member_deltas(batch_df, 0)),
            batch_id,
        )

        count_deltas = counts.changes.read([batch_id])
        affected_counts = counts.look_up(count_deltas).join(
            count_deltas, "value", "left_semi"
        )
        as_of = updates.agg(F.max("msg_ts")).scalar().alias("msg_ts")
        count_records = affected_counts.select(
            *to_text_record("value", "members"), as_of
        )
        changelog.append(with_update_positions(count_records, batch_id), batch_id)

    return update_counts


def _to_member_deltas(records: DataFrame, delta: int) -> DataFrame:
    return (
        drop_tombstones(records)
        .select("msg_value", F.lit(delta))
        .toDF("value", "members")
    )
