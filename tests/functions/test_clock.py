from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from topicworks.functions import clock


def test_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 10, tzinfo=UTC),
    ]
    result = create_df(spark, "t timestamp", zip(timestamps)).select(
        clock.utc_day("t"),
        clock.period_start("t", clock.HOUR),
        clock.truncate_to_millis("t"),
    )
    assert collect_sorted_rows(result) == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            datetime(1969, 12, 31, 23, 59, 59, 999000, UTC),
        ),
        (date(2025, 3, 10), timestamps[1], timestamps[1]),
    ]


def test_ntz_round_trip_is_unaffected_by_session_dst_transitions(spark):
    naive_timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        datetime(2025, 11, 2, 4, 45),
    ]
    instant = clock.from_utc_ntz(F.col("reading"))
    result = create_df(spark, "reading timestamp_ntz", zip(naive_timestamps)).select(
        instant, clock.to_utc_ntz(instant)
    )
    assert collect_sorted_rows(result) == [
        (ts.replace(tzinfo=UTC), ts) for ts in naive_timestamps
    ]
