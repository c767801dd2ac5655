"""Markov chain operators for counting state transitions and projecting state distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import TIME_ORDER
from topicworks.functions.clock import millis_between
from topicworks.operators.lookup import fits_broadcast, skew_join
from topicworks.operators.tables import with_previous
from topicworks.sources.scratch import materialize

STEPS_PER_TABLE = 5


def count_transitions(changes: DataFrame, key: str, state_col: str) -> DataFrame:
    """Count each key's consecutive changes in time order, grouped by `state` and `next_state`.

    Returns the transition count (`moves`), the number of distinct `keys`, the transition
    probability (`chance`) and `mean_gap_seconds`.
    """
    transitions = with_previous(changes, key, TIME_ORDER, [state_col, "msg_ts"]).select(
        key,
        F.col("previous")[state_col].alias("state"),
        F.col(state_col).alias("next_state"),
        millis_between("previous.msg_ts", "msg_ts").alias("gap_ms"),
    )
    transition_counts = materialize(
        transitions.where(F.col("state").isNotNull())
        .groupBy("state", "next_state")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(key).alias("keys"),
            (F.avg("gap_ms") / 1000).alias("mean_gap_seconds"),
        )
    )
    outgoing_totals = transition_counts.groupBy("state").agg(
        F.sum("moves").alias("departures")
    )
    probability = (F.col("moves") / F.col("departures")).alias("chance")
    return skew_join(transition_counts, outgoing_totals, "state").select(
        "state", "next_state", "moves", "keys", probability, "mean_gap_seconds"
    )


def project_shares(
    shares: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Add `projected`, the `share` of each `state` after `num_steps` transitions.

    `transitions` has columns `state`, `next_state` and `chance`. States with no outgoing
    transitions are absorbing. States may be arbitrary text, so the transition matrix stays a
    DataFrame and each step is a join.
    """
    self_loops = shares.join(
        transitions.select("state").distinct(), "state", "left_anti"
    ).select("state", F.col("state").alias("next_state"), F.lit(1.0).alias("chance"))
    matrix = materialize(transitions.select(*self_loops.columns).union(self_loops))
    can_broadcast = fits_broadcast(matrix)
    current = shares
    for step in range(1, num_steps + 1):
        if can_broadcast:
            # There are no more states than matrix rows, so use one partition to avoid a shuffle.
            joined = current.coalesce(1).join(F.broadcast(matrix), "state")
        else:
            joined = skew_join(matrix, current, "state")
        current = joined.groupBy(F.col("next_state").alias("state")).agg(
            F.sum(F.col("share") * F.col("chance")).alias("share")
        )
        if step % STEPS_PER_TABLE == 0:
            current = materialize(current)
    projected = current.withColumnRenamed("share", "projected")
    return shares.join(projected, "state", "left").fillna(0.0, ["projected"])
