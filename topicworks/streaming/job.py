"""Lifecycle management for the streaming queries that make up a job."""

import logging
import threading
import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicworks.functions.clock import format_interval
from topicworks.settings import (
    PARQUET_DEFAULTS,
    STATE_DEFAULTS,
    with_config_defaults,
    is_local,
)
from topicworks.sources.folder import Folder
from topicworks.sources.scratch import cached, scratch_scope

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = timedelta(minutes=1)
# How long a shutdown waits for in-flight micro-batches.
SHUTDOWN_WAIT = timedelta(seconds=10)


@dataclass(frozen=True)
class StreamJob:
    """Named streaming queries in dependency order, each checkpointed at `<progress>/<name>`.

    A job with a `settle` callback runs in passes. Each pass processes all input available at its
    start, in any number of micro-batches, and then calls `settle` to advance the job's watermark.
    The `conclude` callback flushes the records still pending when the input ends permanently.
    """

    spark: SparkSession
    progress: str
    stages: Mapping[str, DataStreamWriter]
    settle: Callable[[], None] | None = None
    conclude: Callable[[], None] | None = None

    def catch_up(self) -> dict[str, StreamingQuery]:
        """Process all available input, then stop. Return the completed queries for metrics."""
        completed_queries = {}
        for name in self.stages:
            completed_queries[name] = query = self._start(name, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        self._end_pass()
        return completed_queries

    def finish(self) -> None:
        """Process the rest of an input that has ended, then flush any pending records."""
        if not self._finished().exists():
            self.catch_up()
        if self.conclude:
            self._finished().create()
            self.conclude()

    def run(
        self, shutdown: threading.Event, interval: timedelta = TRIGGER_INTERVAL
    ) -> None:
        """Run until `shutdown` is set. If one query fails, stop the others and raise its error."""
        if not self.settle:
            return self._run_together(
                self.stages, shutdown, processingTime=format_interval(interval)
            )
        while not shutdown.is_set():
            for name in self.stages:
                self._run_together([name], shutdown, availableNow=True)
            if not shutdown.is_set():
                self._end_pass()
                shutdown.wait(interval.total_seconds())

    def _end_pass(self) -> None:
        if self.settle:
            with scratch_scope():
                self.settle()

    def _run_together(
        self, names: Iterable[str], shutdown: threading.Event, **trigger
    ) -> None:
        queries = []
        try:
            for name in names:
                queries.append(self._start(name, **trigger))
            while all(query.isActive for query in queries) and not shutdown.wait(0.5):
                continue
        finally:
            _stop_between_batches(queries)
        for query in queries:
            if error := query.exception():
                raise error

    def _finished(self) -> Folder:
        return Folder(self.spark, self.progress) / "finished"

    def _start(self, name: str, **trigger) -> StreamingQuery:
        if self._finished().exists():
            raise RuntimeError(
                f"The job at {self.progress} was finished and takes no more input"
            )
        writer = self.stages[name].option(
            "checkpointLocation", f"{self.progress}/{name}"
        )
        defaults = PARQUET_DEFAULTS | STATE_DEFAULTS
        if is_local(self.spark):
            # Each partition opens its own state stores; the default 200 would overload one machine.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        log.info("Starting the query at %s/%s", self.progress, name)
        with with_config_defaults(self.spark, defaults):
            return writer.trigger(**trigger).start()


def foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    *,
    cache: bool = False,
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and its ID, then release its scratch tables.

    Unless the micro-batch is cached, every action re-reads all of its columns from the source.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch_df) if cache else nullcontext():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)


def _stop_between_batches(queries: list[StreamingQuery]) -> None:
    """Stop the queries, waiting up to `SHUTDOWN_WAIT` for in-flight batches.

    Interrupting a batch is safe, but it has to be reprocessed after a restart.
    """
    deadline = time.monotonic() + SHUTDOWN_WAIT.total_seconds()
    for query in queries:
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        query.stop()
