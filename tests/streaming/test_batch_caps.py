"""Verify that limiting micro-batch size drops no stored records with the default grace period."""

import os
from itertools import groupby
from operator import attrgetter

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_definition, create_records_table
from topicworks.settings import FILES_PER_BATCH, configured
from topicworks.streaming import queries

NUM_FILES = 4


def write_uneven_files(records, output_dir):
    """Write each partition in offset order, some to a single file and others across all four."""
    records_by_file = [[] for _ in range(NUM_FILES)]
    sorted_records = sorted(records, key=attrgetter("msg_partition", "msg_offset"))
    for partition, group in groupby(sorted_records, attrgetter("msg_partition")):
        partition_records, first_file_index, file_count = (
            list(group),
            *[(0, NUM_FILES), (0, 1), (NUM_FILES - 1, 1)][partition % 3],
        )
        for record_index, record in enumerate(partition_records):
            records_by_file[
                first_file_index + record_index * file_count // len(partition_records)
            ].append(record)
    output_dir.mkdir()
    for file_index, file_records in enumerate(records_by_file):
        pq.write_table(
            create_records_table(file_records), output_dir / f"{file_index}.parquet"
        )
        os.utime(output_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))
    return str(output_dir)


@pytest.mark.parametrize(
    "query", [queries.paid_orders_live_tables, queries.user_discount_changes_stream]
)
def test_multi_file_input_matches_reference_result(spark, awkward_data, query):
    file_per_partition_conf = {
        "spark.sql.shuffle.partitions": NUM_FILES,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, file_per_partition_conf | {FILES_PER_BATCH.name: 1}):
        assert assert_matches_definition(spark, query, awkward_data) > 0
