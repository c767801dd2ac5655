import inspect
import os
import signal
import threading
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tests import examples
from tests.support import collect_sorted_rows
from topicworks.catalog import BATCH_JOBS, QUERIES, STREAM_JOBS
from topicworks.cli import build_parser, main
from topicworks.sources.stored import read_table
from topicworks.sources.topics import read_topic


def read_balances(spark, output):
    return collect_sorted_rows(
        read_topic(spark, f"{output}/aggregated-balances"), "msg_key", "msg_value"
    )


@pytest.fixture
def stream_balances(topic, output, progress):
    movements_path = topic("movements", *examples.MOVEMENTS).location
    return [
        "stream-balances",
        "--movements",
        movements_path,
        "--output",
        output,
        "--progress",
        progress,
    ]


def test_all_jobs_and_queries_have_docstrings():
    assert all(map(inspect.getdoc, [*BATCH_JOBS, *STREAM_JOBS, *QUERIES.values()]))


def test_docs_list_all_jobs_and_queries():
    repo_root = Path(__file__).parents[1]
    docs_text = "".join(
        (repo_root / name).read_text("utf-8")
        for name in ("README.md", "docs/queries.md")
    )
    commands = [job.__name__.replace("_", "-") for job in (*BATCH_JOBS, *STREAM_JOBS)]
    assert [
        name for name in (*commands, *QUERIES) if f"`{name}`" not in docs_text
    ] == []


def test_parser_converts_and_validates_options():
    parse = build_parser().parse_args
    sessions_argv = ["stream-sessions", "--movements=m", "--output=o", "--progress=p"]
    assert parse([*sessions_argv, "--gap=2h"]).gap == timedelta(hours=2)
    parsed_args = parse(
        ["build-suggestions", "--orders=i", "--output=o", "--until=2025-03-24"]
    )
    assert (parsed_args.until, parsed_args.count) == (
        datetime(2025, 3, 24, tzinfo=UTC),
        5,
    )
    for invalid_argv in (
        [*sessions_argv, "--gap=soon"],
        sessions_argv[:-1],
        ["query", "unknown"],
    ):
        with pytest.raises(SystemExit):
            parse(invalid_argv)


def test_batch_jobs_run_by_name_and_propagate_errors(spark, topic, output):
    movements_path = topic("movements", *examples.MOVEMENTS).location
    main(["backfill-balances", "--movements", movements_path, "--output", output])
    assert read_balances(spark, output) == examples.BALANCES
    with pytest.raises(SparkRuntimeException, match="Failed to decode"):
        main(["validate-movements", "--movements", movements_path])


def test_query_result_is_printed_or_written(spark, sample_data, output, capsys):
    query_argv = [
        "query",
        "partition_count_sizing",
        "--data-dir",
        sample_data,
        "--counts",
        "5",
    ]
    main(query_argv)
    assert "speedup" in capsys.readouterr().out
    main([*query_argv, "--output", output])
    assert (
        collect_sorted_rows(read_table(spark, output, "partitions int")) == [(5,)] * 4
    )


def test_stream_shuts_down_gracefully_on_sigterm(spark, stream_balances, output):
    def terminate_after_first_batch():
        deadline = time.monotonic() + 120
        while not Path(output, "aggregated-balances/batch=0").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    main([*stream_balances, "--every", "1s"])
    assert spark.streams.active == []
    assert read_balances(spark, output) == examples.BALANCES


def test_streaming_query_failure_stops_entire_job(spark, stream_balances):
    with pytest.raises(StreamingQueryException, match="Failed to decode"):
        main([*stream_balances, "--no-quarantine"])
    assert spark.streams.active == []
