from tests.support import Record, timestamp_at, create_records_df, collect_sorted_rows
from topicworks.sources.replay import split_by_offset, split_by_time


def test_split_by_offset_preserves_order_within_partitions(spark):
    positions = [(0, 0), (0, 1), (0, 8), (0, 9), (1, 2**40), (1, 2**40 + 1), (2, 5)]
    records_df = create_records_df(
        spark,
        *(Record(None, None, timestamp_at(), *position) for position in positions)
    )
    first, second = (
        collect_sorted_rows(split_df, "msg_partition", "msg_offset")
        for split_df in split_by_offset(records_df, 2)
    )
    assert first == [(0, 0), (0, 1), (1, 2**40), (2, 5)]
    assert second == [(0, 8), (0, 9), (1, 2**40 + 1)]


def test_split_by_time_keeps_records_outside_reference_range(spark):
    reference_df = create_records_df(
        spark, *(Record(None, None, timestamp_at(days=day)) for day in (0, 10))
    )
    other_df = create_records_df(
        spark, *(Record(None, None, timestamp_at(days=day)) for day in (-5, 4, 6, 20))
    )
    splits = split_by_time({"other": other_df}, reference_df, 2)["other"]
    assert [collect_sorted_rows(split_df, "msg_offset") for split_df in splits] == [
        [(0,), (1,)],
        [(2,), (3,)],
    ]
