"""Total balance per discount profile, maintained incrementally from a join of two changelogs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA, LOG_ORDER, POSITION_COLUMNS
from topicworks.operators.tables import latest, sum_by
from topicworks.sources.stored import MergedTable
from topicworks.sources.topics import keyed, stream_topics
from topicworks.streaming.job import StreamJob, foreach_batch

# Sum balances as decimals so that retractions leave no rounding error. Balances too large for
# that are summed separately as doubles, so they do not reduce the precision of the others.
_DECIMAL_TYPE = "decimal(38,15)"
_DECIMAL_LIMIT = 1e15
_TOTAL_SCHEMA = (
    f"profile string, accounts bigint, ordinary {_DECIMAL_TYPE}, huge double"
)
_SIDE_SCHEMA = f"topic string, {ENVELOPE_SCHEMA}"


def stream_balance_by_profile(
    spark: SparkSession, *, balances: str, profiles: str, output: str, progress: str
) -> StreamJob:
    """Maintain the account count and total balance per profile in `<output>/balance-by-profile`.

    `balances` is a changelog such as the output of `stream-balances`. An update on either side
    retracts the account's previous contribution and adds its current one.
    """
    account_state = MergedTable(
        spark, f"{progress}/accounts", _SIDE_SCHEMA, _latest_per_key, key="msg_key"
    )
    totals = _total_table(spark, output)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        account_state.apply(batch_df, batch_id)
        updates = account_state.changes.read([batch_id])
        previous = account_state.look_up(updates, before=batch_id)
        totals.apply(_holding_deltas(previous, updates), batch_id)

    changes = keyed(stream_topics(spark, balances=balances, profiles=profiles))
    return StreamJob(spark, progress, {"join": foreach_batch(changes, update_totals)})


def balance_by_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the current `stream_balance_by_profile` totals, omitting profiles with no accounts."""
    total_balance = (F.col("ordinary").cast("double") + F.col("huge")).alias(
        "total_balance"
    )
    totals = _total_table(spark, output).read()
    return totals.where(F.col("accounts") > 0).select(
        "profile", "accounts", total_balance
    )


def _total_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark, f"{output}/balance-by-profile", _TOTAL_SCHEMA, sum_by("profile")
    )


def _latest_per_key(records: DataFrame) -> DataFrame:
    latest_record = latest([*POSITION_COLUMNS, "msg_ts", "msg_value"], LOG_ORDER).alias(
        "last"
    )
    return (
        records.groupBy("topic", "msg_key")
        .agg(latest_record)
        .select("topic", "msg_key", "last.*")
    )


def _holding_deltas(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """Return deltas that retract each updated account's old contribution and add its new one."""
    combined = previous.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    before = _latest_holding(~F.col("is_new"), -1)
    after = _latest_holding(F.lit(True), 1)
    delta = F.col("balance") * F.col("sign")
    is_oversized = F.abs(delta) >= _DECIMAL_LIMIT
    # Both inputs are compacted, so a key has at most four rows and map-side aggregation won't help.
    return (
        combined.repartition("msg_key")
        .groupBy("msg_key")
        .agg(
            before.alias("before"),
            after.alias("after"),
            F.bool_or("is_new").alias("in_batch"),
        )
        .where("in_batch")
        .select(F.inline(F.array("before", "after")))
        .dropna()
        .select(
            "profile",
            F.col("sign").alias("accounts"),
            F.when(is_oversized, 0.0)
            .otherwise(delta)
            .cast(_DECIMAL_TYPE)
            .alias("ordinary"),
            F.when(is_oversized, delta).otherwise(0.0).alias("huge"),
        )
    )


def _latest_holding(condition: Column, sign: int) -> Column:
    """Aggregate an account's latest profile and balance over the records matching `condition`."""
    record = F.struct(*LOG_ORDER, "msg_value")
    profile, raw_balance = (
        F.max(F.when(condition & (F.col("topic") == topic), record))["msg_value"]
        for topic in ("profiles", "balances")
    )
    balance = raw_balance.cast("double").alias("balance")
    return F.struct(profile.alias("profile"), balance, F.lit(sign).alias("sign"))
