from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import examples
from tests.streaming.faults import crash_after_every_write, remove_last_commits
from tests.support import (
    timestamp_at,
    get_ordered_values_by_key,
    create_df,
    movement,
    collect_sorted_rows,
)
from topicworks.operators.tables import changelog_to_table
from topicworks.plans.bank.publishing import OUTBOX_SCHEMA, publish_movements
from topicworks.sources.topics import read_topic
from topicworks.streaming import bank


def read_balance_updates(spark, output):
    return read_topic(spark, f"{output}/aggregated-balances")


def test_movements_are_processed_exactly_once_across_crashes_and_retries(
    spark, topic, output, progress
):
    movements = topic("movements", *examples.MOVEMENTS[:2])

    def run_job():
        locations = {
            "movements": movements.location,
            "output": output,
            "progress": progress,
        }
        bank.stream_balances(spark, **locations).catch_up()

    run_job()
    remove_last_commits(progress)
    run_job()
    movements.send(*examples.MOVEMENTS[2:])
    crash_after_every_write(run_job)

    updates_df = read_balance_updates(spark, output)
    assert collect_sorted_rows(updates_df, "msg_key", "msg_value") == sorted(
        [("a", "10.5"), *examples.BALANCES]
    )
    assert get_ordered_values_by_key(updates_df)["a"] == ["10.5", "15.0"]
    assert (
        collect_sorted_rows(changelog_to_table(updates_df), "msg_key", "msg_value")
        == examples.BALANCES
    )
    quarantined_rows = collect_sorted_rows(
        read_topic(spark, f"{output}/quarantine"), "msg_key", "msg_value"
    )
    assert quarantined_rows == [examples.INVALID_MOVEMENT[:2]]
    receipts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{output}/receipts"), "msg_offset", "receipt"
        )
    )
    assert list(receipts) == [0, 1, 2, 4, 5, 6, 7]
    assert receipts[4] == "Received record for user b with balance 5.0"


def test_invalid_payload_fails_job_when_quarantine_is_disabled(
    spark, topic, output, progress
):
    movements_path = topic("movements", *examples.MOVEMENTS).location
    job = bank.stream_balances(
        spark,
        movements=movements_path,
        output=output,
        progress=progress,
        quarantine=False,
    )
    with pytest.raises(StreamingQueryException) as exc_info:
        job.catch_up()
    assert f"Failed to decode: {examples.INVALID_MOVEMENT.msg_value}" in str(
        exc_info.value
    )
    assert read_balance_updates(spark, output).isEmpty()


def test_restarted_consumer_reads_only_new_records(spark, output, progress):
    def publish_and_consume(count):
        entries = [(txn_id, None, 1.0, datetime(2025, 3, 8)) for txn_id in range(count)]
        records_path = f"{output}/banking-records"
        publish_movements(
            create_df(spark, OUTBOX_SCHEMA, entries), records_path, keys_by_rule=True
        )
        job = bank.stream_balances(
            spark,
            movements=records_path,
            output=output,
            progress=progress,
            quarantine=False,
        )
        return sum(
            batch.numInputRows for batch in job.catch_up()["receive"].recentProgress
        )

    assert [publish_and_consume(count) for count in (10, 10, 15)] == [10, 0, 5]
    balances = dict(
        collect_sorted_rows(
            changelog_to_table(read_balance_updates(spark, output)),
            "msg_key",
            "msg_value",
        )
    )
    assert balances == {
        "by_six": "3.0",
        "by_two": "5.0",
        "by_three": "2.0",
        "other": "5.0",
    }


def test_alert_rounding_matches_sequential_sum_across_batches(
    spark, topic, output, progress
):
    # Summed in order, the first three amounts fall just below zero due to floating-point
    # rounding. Summing the second batch on its own gives exactly -0.6.
    movements = topic("movements")
    for amounts in ([0.6], [-0.5, -0.1], [0.0], [1.0]):
        movements.send(*(movement("a", amount) for amount in amounts))
        locations = {
            "movements": movements.location,
            "output": output,
            "progress": progress,
        }
        bank.stream_overdraft_alerts(spark, **locations).catch_up()
    alerts_df = spark.read.parquet(f"{output}/overdraft-alerts")
    assert collect_sorted_rows(alerts_df, "msg_offset", "alert", "balance") == [
        (2, "overdrawn", 0.6 - 0.5 - 0.1),
        (4, "recovered", 1.0),
    ]


def test_late_movement_merges_two_sessions(spark, topic, output, progress):
    movements = topic("movements")

    def send_and_get_sessions(*timestamps):
        movements.send(*(movement("a", 1, timestamp) for timestamp in timestamps))
        locations = {
            "movements": movements.location,
            "output": output,
            "progress": progress,
        }
        bank.stream_sessions(spark, **locations).catch_up()
        return collect_sorted_rows(
            bank.sessions_table(spark, output).read(), "first_ts", "movements"
        )

    assert (
        len(
            send_and_get_sessions(
                timestamp_at(), timestamp_at(minutes=60), timestamp_at(days=90)
            )
        )
        == 3
    )
    assert send_and_get_sessions(timestamp_at(minutes=30)) == [
        (timestamp_at(), 3),
        (timestamp_at(days=90), 1),
    ]
