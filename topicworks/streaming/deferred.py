"""Deferred join of a fact stream to a context stream, once the context has caught up in event time.

Spark's stream-stream join is unsuitable here: it cannot select the latest of several matches, it
silently drops late facts, and it never emits the newest facts when the input ends. Instead, both
streams are written to state tables, and facts that are due are joined with regular batch
operators, which also spread a hot key across many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.functions.clock import timestamp_literal, duration_to_millis
from topicworks.sources.stored import BatchLog, MergedTable, Transform
from topicworks.sources.topics import filter_topic, union_topics
from topicworks.streaming.clocks import JobWatermark
from topicworks.streaming.job import StreamJob, foreach_batch

# Batch ID for the pending facts that are flushed when the input ends.
FINAL_BATCH_ID = 2**31 - 1


@dataclass(frozen=True)
class JoinSpec:
    """A deferred join definition. Parsed facts and context have `key`, a position and a time."""

    key: str
    read_facts: Transform
    read_context: Transform
    # How long after a fact's event time a context record can still affect its result.
    reach: timedelta
    # Computes the output rows from the facts and their context.
    decide: Callable[[DataFrame, DataFrame], DataFrame]


def deferred_join(
    facts: DataFrame,
    context: DataFrame,
    spec: JoinSpec,
    *,
    output: BatchLog,
    progress: str,
    grace: timedelta,
) -> StreamJob:
    """Join each raw fact once the watermark is more than `spec.reach + grace` past its event time.

    Emitted facts are evicted. Context never expires, so a fact is joined however late it arrives.
    """
    spark = facts.sparkSession
    fact_schema = spec.read_facts(facts).schema.add("batch_id", "integer")
    context_schema = spec.read_context(context).schema
    pending_table = MergedTable(spark, f"{progress}/waiting", fact_schema)
    context_table = MergedTable(
        spark, f"{progress}/context", context_schema, key=spec.key
    )
    watermark = JobWatermark(spark, progress, topics=2)

    def is_due(after_pass: int) -> Column:
        cutoff = timestamp_literal(
            watermark.time(after_pass) - duration_to_millis(grace + spec.reach)
        )
        return (F.col("batch_id") < after_pass) & (F.col("msg_ts") < cutoff)

    def publish(build_filter: Callable[[], Column], batch_id: int) -> None:
        if not output.batch(batch_id).exists():
            due_facts = pending_table.read().where(build_filter())
            output.append(
                spec.decide(due_facts, context_table.look_up(due_facts)), batch_id
            )

    def publish_last_pass() -> None:
        for previous_pass, last_pass in pairwise(watermark.passes()[-2:]):
            publish(lambda: is_due(last_pass) & ~is_due(previous_pass), last_pass)

    def is_pending() -> Column:
        return ~is_due(watermark.passes()[-1])

    def buffer_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The job may have crashed between advancing the watermark and publishing.
        publish_last_pass()
        new_facts = spec.read_facts(filter_topic(batch_df, "facts"))
        tagged_facts = new_facts.withColumn("batch_id", F.lit(batch_id))
        pending_table.apply(
            tagged_facts, batch_id, retain=lambda df: df.where(is_pending())
        )
        context_table.apply(
            spec.read_context(filter_topic(batch_df, "context")), batch_id
        )
        watermark.note(batch_df, batch_id)

    def advance_and_publish() -> None:
        watermark.advance()
        publish_last_pass()

    inputs = union_topics({"facts": facts, "context": context})
    stages = {"join": foreach_batch(inputs, buffer_batch)}
    return StreamJob(
        spark,
        progress,
        stages,
        advance_and_publish,
        lambda: publish(is_pending, FINAL_BATCH_ID),
    )
