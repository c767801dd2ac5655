"""Count users per colour, using only each user's latest choice.

A user's lines span multiple partitions, so the latest is determined by time rather than offset.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import TIME_ORDER
from topicworks.functions.clock import utc_day
from topicworks.operators.lookup import lookup_join
from topicworks.operators.scan import running_sum, scan
from topicworks.operators.tables import count_members, latest_by_key, membership_deltas
from topicworks.sources.scratch import materialize


def latest_user_colours(choices: DataFrame) -> DataFrame:
    """Return each user's current colour, when they chose it and their total number of choices."""
    return latest_by_key(choices, "user_id", TIME_ORDER, choices=F.count("*")).select(
        "user_id", "colour", F.col("msg_ts").alias("chosen_ts"), "choices"
    )


def users_per_colour(choices: DataFrame) -> DataFrame:
    """Count the current users of every colour ever chosen, including colours now at 0."""
    member_counts = count_members(choices, "user_id", "colour", TIME_ORDER)
    return member_counts.select("colour", F.col("members").alias("users"))


def count_updates(choices: DataFrame) -> DataFrame:
    """Return every retraction and addition with the colour's running `users` count."""
    deltas = materialize(membership_deltas(choices, "user_id", "colour", TIME_ORDER))
    return scan(
        deltas, ["colour"], [*TIME_ORDER, "delta"], users=running_sum(F.col("delta"))
    )


def daily_counts(choices: DataFrame) -> DataFrame:
    """Compute each colour's end-of-day user count and share for days with at least one choice."""
    changes = materialize(_daily_changes(choices))
    # The calendar has only one row per day, so unpartitioned windows are safe.
    day_window = Window.orderBy("report_day")
    calendar = (
        changes.groupBy("report_day")
        .agg(F.sum("delta").alias("new_users"))
        .select(
            "report_day",
            F.row_number().over(day_window).alias("day_number"),
            F.count("*").over(Window.partitionBy()).alias("last_day_number"),
            F.sum("new_users").over(day_window).alias("all_users"),
        )
    )
    colour_window = Window.partitionBy("colour").orderBy("day_number")
    valid_until = F.coalesce(
        F.lead("day_number").over(colour_window) - 1, "last_day_number"
    )
    forward_filled = (
        lookup_join(changes, calendar, "report_day")
        .select(
            "colour",
            F.sum("delta").over(colour_window).alias("users"),
            F.sequence("day_number", valid_until).alias("days"),
        )
        .where(F.col("users") > 0)
        .withColumn("day_number", F.explode("days"))
    )
    return lookup_join(forward_filled, calendar, "day_number").select(
        "report_day",
        "colour",
        "users",
        (F.col("users") / F.col("all_users")).alias("share"),
    )


def _daily_changes(choices: DataFrame) -> DataFrame:
    """Compute each colour's net daily change in users, windowing over one row per user and day."""
    end_of_day = choices.groupBy("user_id", utc_day("msg_ts").alias("report_day")).agg(
        F.max_by("colour", F.struct(*TIME_ORDER)).alias("joined")
    )
    previous_colour = F.lag("joined").over(
        Window.partitionBy("user_id").orderBy("report_day")
    )
    return (
        end_of_day.withColumn("left", previous_colour)
        .unpivot("report_day", ["joined", "left"], "move", "colour")
        .where(F.col("colour").isNotNull())
        .groupBy("report_day", "colour")
        .agg(F.sum(F.when(F.col("move") == "joined", 1).otherwise(-1)).alias("delta"))
    )
