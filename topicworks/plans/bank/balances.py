"""Compute account balances and balance history from typed movements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER, POSITION_COLUMNS
from topicworks.operators.ordered_totals import non_negative_total, running_total
from topicworks.operators.scan import running_count, running_sum, scan_segments
from topicworks.operators.segments import Segments

BALANCE_SCHEMA = "account string, balance double, movements bigint"

_OPENING_BALANCE_OFFSET = -(2**63)


def account_balances(
    movements: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Compute each account's balance, movement count and extra aggregates (batch or streaming)."""
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return movements.groupBy("account", *extra_keys).agg(
        F.sum("movement").alias("balance"), F.count("*").alias("movements"), *extra_aggs
    )


def running_balances(movements: DataFrame) -> DataFrame:
    """Add a per-account sequence number, `seq`, and the running `balance`, both in log order."""
    segments = Segments.measure(movements, ["account"], LOG_ORDER)
    numbered = scan_segments(segments.assign(movements), segments, seq=running_count())
    with_totals = running_total(numbered, segments, "movement")
    return with_totals.select(
        *movements.columns, "seq", F.col("total_after").alias("balance")
    )


def turnover(movements: DataFrame, groups: Sequence[Column | str]) -> DataFrame:
    """Compute each group's movement count, total credits and total debits (zero or negative)."""
    return movements.groupBy(*groups).agg(
        F.count("*").alias("movements"),
        F.sum(F.greatest("movement", F.lit(0.0))).alias("credits"),
        F.sum(F.least("movement", F.lit(0.0))).alias("debits"),
    )


def daily_statements(movements: DataFrame) -> DataFrame:
    """Compute turnover and opening and closing balances per account and active booking day."""
    daily_turnover = turnover(
        movements, ["account", F.to_date("booked_at").alias("booking_day")]
    )
    total = F.sum(F.col("credits") + F.col("debits"))
    window = Window.partitionBy("account").orderBy("booking_day")
    return daily_turnover.withColumns(
        {
            "opening": F.zeroifnull(
                total.over(window.rowsBetween(Window.unboundedPreceding, -1))
            ),
            "closing": total.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )


def find_overdraft_episodes(movements: DataFrame) -> DataFrame:
    """Return one row per run of consecutive movements that left an account overdrawn."""
    segments = Segments.measure(movements, ["account"], LOG_ORDER)
    was_overdrawn = F.col("was_below")
    is_overdrawn = F.col("is_below")
    is_start = is_overdrawn & ~was_overdrawn
    episode_rows = _with_balances(movements, segments).where(
        was_overdrawn | is_overdrawn
    )
    return (
        scan_segments(episode_rows, segments, episode=running_sum(is_start.cast("int")))
        .groupBy("account", "episode")
        .agg(
            F.max(F.when(is_start, F.col("msg_ts"))).alias("start_ts"),
            F.max(F.when(~is_overdrawn, F.col("msg_ts"))).alias("end_ts"),
            F.count_if(is_overdrawn).alias("movements"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def resume_running_balances(
    movements: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Add the running `balance`, `was_below` and `is_below`, starting from `opening_balances`.

    Each opening balance is prepended as a synthetic movement, so that floating-point rounding near
    zero does not depend on batch boundaries.
    """
    opening_entries = opening_balances.select(
        "account",
        F.col("balance").alias("movement"),
        F.lit(_OPENING_BALANCE_OFFSET).alias("msg_offset"),
        F.lit(0).alias("msg_partition"),
    )
    entries = movements.unionByName(opening_entries, allowMissingColumns=True)
    segments = Segments.measure(movements, ["account"], LOG_ORDER)
    return _with_balances(entries, segments).where(
        F.col("msg_offset") > _OPENING_BALANCE_OFFSET
    )


def overdraft_alerts(balances: DataFrame) -> DataFrame:
    """Return an alert for each `resume_running_balances` row that starts or ends an overdraft."""
    alert = F.when(F.col("is_below"), "overdrawn").otherwise("recovered")
    return balances.where(F.col("was_below") != F.col("is_below")).select(
        *POSITION_COLUMNS, "msg_ts", "account", alert.alias("alert"), "balance"
    )


def balances_with_declines(movements: DataFrame) -> DataFrame:
    """Compute each account's balance, declining any debit that would overdraw it."""
    totals = non_negative_total(movements, "account", "movement", LOG_ORDER)
    return totals.withColumnRenamed("total", "balance")


def diff_balances(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare balances before and after a merge, marking each inserted, updated or unchanged."""
    previous = before.toDF("account", "balance_before", "movements_before")
    change_kind = (
        F.when(F.isnull("movements_before"), "inserted")
        .when(F.col("movements_before") < F.col("movements"), "updated")
        .otherwise("unchanged")
    )
    return after.join(previous, "account", "left").select(
        "account",
        "balance_before",
        "balance",
        "movements",
        change_kind.alias("change_kind"),
    )


def _with_balances(movements: DataFrame, segments: Segments) -> DataFrame:
    """Add the running `balance` and the overdraft flags `was_below` and `is_below`."""
    with_totals = running_total(segments.assign(movements), segments, "movement")
    return with_totals.withColumnRenamed("total_after", "balance").withColumns(
        {"was_below": F.col("total_before") < 0, "is_below": F.col("balance") < 0}
    )
