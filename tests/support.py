"""Test helpers for building small topics and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicworks.definitions import sql_definition, prepend_shared_ctes

START = datetime(2025, 3, 8, tzinfo=UTC)
# Columns containing numbers formatted as strings. The SQL definitions omit them.
JVM_FORMATTED_COLUMNS = ("balance_text", "receipt")
# Columns with implementation-defined values. Other tests check their invariants.
IMPLEMENTATION_DEFINED_COLUMNS = {
    "paid_orders_handover": ("msg_partition", "msg_offset")
}

RECORD_SCHEMA = pa.schema(
    {
        "msg_key": pa.string(),
        "msg_value": pa.string(),
        "msg_ts": pa.timestamp("us", "UTC"),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
    }
)


class Record(NamedTuple):
    """A topic record. If `msg_offset` is None, the next offset is assigned when it is sent."""

    msg_key: str | None
    msg_value: str | None
    msg_ts: datetime = START
    msg_partition: int = 0
    msg_offset: int | None = None


def timestamp_at(**timedelta_kwargs: float) -> datetime:
    return START + timedelta(**timedelta_kwargs)


def order(
    user, order_id, amount=100.0, time=START, products=("tea",), partition=0
) -> Record:
    payload = {
        "orderId": order_id,
        "userId": user or "",
        "products": products,
        "amount": amount,
    }
    return Record(user, json.dumps(payload), time, partition)


def make_payment(order_id, status="PAID", time=START, partition=0) -> Record:
    return Record(
        order_id, json.dumps({"orderId": "other", "status": status}), time, partition
    )


def make_discount(profile, amount, time=START) -> Record:
    return Record(profile, json.dumps({"profile": profile, "amount": amount}), time)


def movement(account, amount, time=START, user=None, partition=0) -> Record:
    booked_at = f"{time:%Y-%m-%dT%H:%M}"
    payload = {"user": user or account or "", "balance": amount, "timestamp": booked_at}
    return Record(account, json.dumps(payload), time, partition)


def create_records_table(records: Iterable[Record], first_offset: int = 0) -> pa.Table:
    records_with_offsets = [
        record._replace(msg_offset=offset) if record.msg_offset is None else record
        for offset, record in enumerate(records, first_offset)
    ]
    return pa.Table.from_pylist(
        [record._asdict() for record in records_with_offsets], RECORD_SCHEMA
    )


def create_records_df(spark: SparkSession, *records: Record) -> DataFrame:
    return spark.createDataFrame(create_records_table(records))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


class TopicFolder:
    """A file-backed topic that writes one Parquet file per non-empty `send` call."""

    def __init__(self, path: Path):
        path.mkdir(parents=True)
        self.location = str(path)
        self._sent = 0

    def send(self, *records: Record) -> "TopicFolder":
        if records:
            temp_path = Path(self.location, ".arriving")
            pq.write_table(create_records_table(records, self._sent), temp_path)
            temp_path.rename(Path(self.location, f"{self._sent:06}.parquet"))
            self._sent += len(records)
        return self


def read_stored_records(data_dir: str, table_name: str) -> list[Record]:
    return [
        Record(**row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected_columns = [table[name] for name in columns] or table.columns
    return sorted(
        zip(*(column.to_pylist() for column in selected_columns)), key=_nulls_first
    )


def count_scanned_rows(executed_df):
    """Return the total number of rows output by the leaf nodes of an executed query plan."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = [
        leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
    ]
    return sum(metric.get().value() for metric in row_metrics if metric.isDefined())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences due to summation order."""
    actual = sorted(actual, key=_doubles_last)
    expected = sorted(expected, key=_doubles_last)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_agree, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_ordered_values_by_key(records_df: DataFrame) -> dict[str, list[str]]:
    """Validate partitions and offsets, and return each key's values in offset order."""
    sorted_records = collect_sorted_rows(
        records_df, "msg_partition", "msg_offset", "msg_key", "msg_value"
    )
    assert all(
        partition >= 0 and offset >= 0 for partition, offset, _, _ in sorted_records
    )
    assert len({record[:2] for record in sorted_records}) == len(sorted_records)
    values_by_key = {}
    for _, _, key, value in sorted_records:
        values_by_key.setdefault(key, []).append(value)
    assert len({(partition, key) for partition, _, key, _ in sorted_records}) == len(
        values_by_key
    )
    return values_by_key


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SELECT statement, which may use the shared CTEs, against the tables in `data_dir`."""
    return _connect(data_dir).sql(prepend_shared_ctes(statement)).to_arrow_table()


def run_sql_definition(query: Callable, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    return _connect(data_dir).sql(sql_definition(query)).to_arrow_table()


def assert_matches_definition(
    spark: SparkSession, query: Callable, data_dir: str
) -> int:
    """Assert that a query's result matches its SQL definition, and return the row count."""
    expected = run_sql_definition(query, data_dir)
    result_df = query(spark, data_dir).drop(*JVM_FORMATTED_COLUMNS)
    result_df = result_df.drop(*IMPLEMENTATION_DEFINED_COLUMNS.get(query.__name__, ()))
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result_df), collect_sorted_rows(expected))
    return expected.num_rows


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _nulls_first(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _doubles_last(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return _nulls_first(non_float_values), _nulls_first(row)


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
