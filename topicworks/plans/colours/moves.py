"""Transitions between favourite colours. Repeating a colour counts as a self-transition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.operators.markov import count_transitions, project_shares
from topicworks.plans.colours.counts import users_per_colour
from topicworks.sources.scratch import materialize


def summarise_transitions(choices: DataFrame) -> DataFrame:
    """Return each colour transition's count, user count, probability and mean duration."""
    return count_transitions(choices, "user_id", "colour").withColumnsRenamed(
        {
            "state": "from_colour",
            "next_state": "to_colour",
            "keys": "users",
            "chance": "share",
        }
    )


def project_colour_shares(choices: DataFrame, steps: int) -> DataFrame:
    """Return each colour's current share of users and its projection after `steps` Markov steps."""
    counts = materialize(users_per_colour(choices))
    total_users = counts.agg(F.sum("users")).first()[0]
    shares = counts.select("colour", F.col("users") / F.lit(total_users)).toDF(
        "state", "share"
    )
    projected = project_shares(
        shares, count_transitions(choices, "user_id", "colour"), steps
    )
    return projected.toDF("colour", "share_now", "share_projected")
