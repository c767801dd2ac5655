"""Hash bucketing by key, so that small key lookups avoid a full table scan.

Rows are sorted by bucket and written in small row groups. Readers filter on the buckets of their
lookup keys, and Parquet skips row groups whose statistics or dictionary rule out those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.settings import KEYED_TABLE_DEFAULTS, with_config_defaults
from topicworks.sources.folder import Folder

BUCKET = "_bucket"
BUCKETS = 1 << 16
# A filter on more buckets than this would prune almost no row groups.
MAX_FILTER_BUCKETS = BUCKETS // 16


def commit_by_bucket(
    folder: Folder, name: str, df: DataFrame, key: str, partition_by: Sequence[str] = ()
) -> bool:
    """Write with `Folder.commit`, clustering rows by bucket. Skewed buckets are split.

    The output is partitioned by copies of the `partition_by` columns. The original columns stay
    in the data files, so these can be read together with unpartitioned files.
    """
    partition_columns = {f"_{column}": F.col(column) for column in partition_by}
    bucketed_df = df.withColumn(BUCKET, _bucket(key)).hint("rebalance", BUCKET)
    sorted_df = bucketed_df.sortWithinPartitions(BUCKET).withColumns(partition_columns)
    with with_config_defaults(df.sparkSession, KEYED_TABLE_DEFAULTS):
        return folder.commit(name, sorted_df, list(partition_columns))


def bucket_pruning_filter(wanted: DataFrame, key: str) -> Column:
    """Build a bucket predicate that matches every key in `wanted`, and possibly other keys."""
    buckets = (
        wanted.select(_bucket(key))
        .distinct()
        .limit(MAX_FILTER_BUCKETS + 1)
        .toArrow()[0]
    )
    if not 0 < len(buckets) <= MAX_FILTER_BUCKETS:
        return F.lit(len(buckets) > 0)
    # Use a SQL string, since `isin` would make one JVM call per bucket.
    return F.expr(f"{BUCKET} IN ({', '.join(map(str, buckets.to_pylist()))})")


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))
