"""Derive per-user discount changes by joining the profile and discount changelogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER
from topicworks.operators.decode import decode_lenient
from topicworks.operators.lookup import lookup_join
from topicworks.operators.scan import next_value, running_max, scan
from topicworks.payloads import DISCOUNT
from topicworks.sources.scratch import materialize

_ALWAYS, _FOREVER = -(2**62), 2**62


def discount_changes(profiles: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return one row per user and timestamp at which their effective discount changes.

    Both changelogs contain keyed records with `arrived_ts`, which is null for the initial state.
    Records with the same arrival time are applied atomically, and the last in log order wins.
    """
    profile_periods = materialize(
        _build_validity_periods(profiles, F.col("msg_value"))
    ).toDF("user_id", "since", "until", "old_profile", "profile")
    discount_periods = materialize(
        _build_validity_periods(decode_lenient(discounts, DISCOUNT), F.col("discount"))
    )
    old_discounts, new_discounts = (
        discount_periods.select(F.struct("*").alias(name)) for name in ("old", "new")
    )

    def is_effective_at(alias: str, profile_column: str, timestamp: Column) -> Column:
        in_period = timestamp.between(
            F.col(f"{alias}.since"), F.col(f"{alias}.until") - 1
        )
        return (F.col(f"{alias}.msg_key") == F.col(profile_column)) & in_period

    valid_from = F.col("since")
    profile_changes = profile_periods.where(valid_from > _ALWAYS)
    profile_changes = lookup_join(
        profile_changes,
        old_discounts,
        is_effective_at("old", "old_profile", valid_from - 1),
        "left",
    )
    profile_changes = lookup_join(
        profile_changes,
        new_discounts,
        is_effective_at("new", "profile", valid_from),
        "left",
    )
    within_profile_period = (F.col("new.msg_key") == F.col("profile")) & F.col(
        "new.since"
    ).between(valid_from + 1, F.col("until") - 1)
    discount_updates = lookup_join(
        profile_periods, new_discounts, within_profile_period
    )
    return (
        profile_changes.select(
            "user_id", valid_from, "profile", "old.value", "new.value"
        )
        .union(
            discount_updates.select(
                "user_id", "new.since", "profile", "new.previous", "new.value"
            )
        )
        .toDF("user_id", "changed_at", "profile", "old_discount", "new_discount")
        .where(~F.col("old_discount").eqNullSafe(F.col("new_discount")))
        .withColumn("changed_at", F.timestamp_micros("changed_at"))
    )


def _build_validity_periods(changes: DataFrame, value: Column) -> DataFrame:
    """Build arrival-time intervals [`since`, `until`) per key, with `previous` and new `value`."""
    valid_from = F.coalesce(F.unix_micros("arrived_ts"), F.lit(_ALWAYS)).alias("since")
    latest_change = F.max(F.struct(*LOG_ORDER, value.alias("value"))).alias("last")
    periods = scan(
        materialize(changes.groupBy("msg_key", valid_from).agg(latest_change)),
        ["msg_key"],
        ["since"],
        until=next_value(F.col("since"), include_current=False),
        before=running_max(F.col("last"), include_current=False),
        after=running_max(F.col("last")),
    )
    return periods.select(
        "msg_key",
        "since",
        F.coalesce("until", F.lit(_FOREVER)).alias("until"),
        F.col("before.value").alias("previous"),
        "after.value",
    )
