"""Tests for idempotent batch writes and recovery from write failures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, count_scanned_rows
from topicworks.operators.tables import sum_by
from topicworks.settings import COMPACT_EVERY, configured
from topicworks.sources import stored
from topicworks.sources.buckets import BUCKET
from topicworks.sources.stored import BatchLog, MergedTable, read_table, write_version

SCHEMA = "key string, total bigint"


def create_totals_df(spark, **totals):
    return create_df(spark, SCHEMA, totals.items())


def create_failing_df(spark):
    """Return a DataFrame that causes a task failure partway through a write."""
    total = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("disk on fire")
    )
    return spark.range(4, numPartitions=2).select(
        F.lit("a").alias("key"), total.alias("total")
    )


def test_read_table_returns_latest_committed_version(spark, output):
    write_version(create_totals_df(spark, a=1), output)
    write_version(create_totals_df(spark, b=2), output)
    with pytest.raises(Exception, match="disk on fire"):
        write_version(create_failing_df(spark), output)
    assert collect_sorted_rows(read_table(spark, output, SCHEMA)) == [("b", 2)]
    assert {"version=1", "version=2"} <= set(os.listdir(output))


def test_append_is_idempotent_per_batch_id(spark, output):
    log = BatchLog(spark, output, SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    assert log.append(create_totals_df(spark, a=1), 9)
    assert log.append(create_totals_df(spark, a=1), 10)
    assert not log.append(create_failing_df(spark), 9)
    assert log.batch_ids() == [9, 10]
    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 1)]


def test_rebuilds_and_appends_cannot_share_a_directory(spark, output):
    write_version(create_totals_df(spark, a=1), f"{output}/rebuilt")
    BatchLog(spark, f"{output}/appended", SCHEMA).append(
        create_totals_df(spark, a=1), 0
    )
    with pytest.raises(ValueError, match="holds a rebuild"):
        BatchLog(spark, f"{output}/rebuilt", SCHEMA)
    with pytest.raises(ValueError, match="holds appended records"):
        write_version(create_totals_df(spark, a=1), f"{output}/appended")


def test_append_unseen_skips_existing_keys(spark, output):
    log = BatchLog(spark, output, SCHEMA, partition_by=["key"])
    assert log.append_unseen(create_totals_df(spark, a=1), ["key"])
    assert log.append_unseen(create_totals_df(spark, a=5, b=2), ["key"])
    assert not log.append_unseen(create_totals_df(spark, b=7), ["key"])
    assert collect_sorted_rows(log.read()) == [("a", 1), ("b", 2)]


def test_merged_table_ignores_duplicate_batches_across_compactions(spark, output):
    with configured(spark, {COMPACT_EVERY.name: 2}):
        table = MergedTable(spark, output, SCHEMA, sum_by("key"))
    assert [
        table.apply(create_totals_df(spark, a=10**batch_id), batch_id)
        for batch_id in (0, 1, 1, 2, 0, 3, 4)
    ].count(False) == 2
    assert collect_sorted_rows(table.read()) == [("a", 11111)]
    assert collect_sorted_rows(table.read(before=3)) == [("a", 111)]
    assert collect_sorted_rows(table.read(before=0)) == []
    assert all("=4" in path for path in table.read().inputFiles())


def test_out_of_order_batch_raises_error(spark, output):
    table = MergedTable(spark, output, SCHEMA, sum_by("key"))
    table.apply(create_totals_df(spark, a=1), 5)
    with pytest.raises(ValueError, match="already past batch 4"):
        table.apply(create_totals_df(spark, a=1), 4)


def test_small_changes_do_not_rewrite_a_large_table(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "MIN_BATCH_BYTES", 0)
    with configured(spark, {COMPACT_EVERY.name: 1}):
        table = MergedTable(spark, output, SCHEMA, sum_by("key"))
    large_df = create_totals_df(spark, **{f"key {i}": i for i in range(20_000)})
    for batch_id, changes_df in enumerate(
        [
            large_df,
            *[create_totals_df(spark, a=1)] * 3,
            large_df,
            create_totals_df(spark, a=1),
        ]
    ):
        table.apply(changes_df, batch_id)
    assert sorted(os.listdir(f"{output}/table")) == ["version=1", "version=5"]
    assert collect_sorted_rows(table.read().where("key IN ('a', 'key 7')")) == [
        ("a", 4),
        ("key 7", 14),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, output):
    table = MergedTable(spark, output, SCHEMA, sum_by("key"))
    table.apply(create_totals_df(spark, a=1), 0)
    with pytest.raises(Exception, match="disk on fire"):
        table.apply(create_failing_df(spark), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.apply(create_totals_df(spark, a=2), 1)
    assert collect_sorted_rows(table.read()) == [("a", 3)]


@pytest.mark.parametrize("keys", [3, 20])
def test_lookup_scans_small_fraction_of_large_table(spark, output, keys):
    num_rows = 400_000
    table = MergedTable(spark, output, SCHEMA, sum_by("key"), key="key")
    with configured(spark, {"parquet.block.size": 32 << 10}):
        table.apply(
            spark.range(num_rows).selectExpr("string(id) AS key", "id AS total"), 0
        )
    lookup_keys_df = create_totals_df(spark, **{str(i): 1 for i in range(keys)})
    table.apply(lookup_keys_df, 1)
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = table.look_up(lookup_keys_df)
        assert dict(matched_df.collect()) == {str(i): i + 1 for i in range(keys)}
    assert keys < count_scanned_rows(matched_df) < num_rows / 8


def test_files_split_by_column_remain_sorted_by_bucket(spark, output):
    table = MergedTable(spark, output, SCHEMA, key="key", files_by=["total"])
    changes_df = spark.range(300).selectExpr(
        "string(id) AS key", "nullif(id % 3, 0) AS total"
    )
    table.apply(changes_df, 0)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(changes_df)
    for path in Path(output).rglob("*.parquet"):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert len(set(columns["total"])) == 1 and columns[BUCKET] == sorted(
            columns[BUCKET]
        )
