"""Record lateness, computed per topic partition so that replays are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.functions.clock import millis_between
from topicworks.operators.scan import running_max, scan


def with_lateness(df: DataFrame, order: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Add `lateness_ms`, the lag behind the running maximum `msg_ts` per `topic` and partition."""
    with_max_ts = scan(
        df, ["topic", "msg_partition"], order, _clock=running_max(F.col("msg_ts"))
    )
    return with_max_ts.select(
        *df.columns, millis_between("msg_ts", "_clock").alias("lateness_ms")
    )
