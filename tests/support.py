"""Test helpers for building small tables and comparing results."""

import io
import itertools
import json
import math
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shiftledger import Warehouse, schemas
from shiftledger.schemas import TableSpec
from shiftledger.sources import filesystem

INPUT_TABLES = [
    schemas.DEVICE_LOGS,
    schemas.PUNCH_LOG,
    schemas.HR_OUTBOX,
    schemas.CURSORS,
    schemas.ROSTER_PAYLOADS,
    schemas.ROSTER,
    schemas.TIMELINE_PAYLOADS,
    schemas.TASKS,
    schemas.SALES_MAPPING,
    schemas.CRM_RECORDS,
    schemas.CRM_MAPPING,
]

_ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.LONG: pa.int64(),
    schemas.FLOAT: pa.float32(),
    schemas.FLAG: pa.bool_(),
    schemas.DAY: pa.date32(),
    schemas.TIME: pa.timestamp("us"),
}
_PARSERS = {schemas.DAY: date.fromisoformat, schemas.TIME: datetime.fromisoformat}

parse_ts = datetime.fromisoformat


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Omitted columns are null; dates and timestamps may be ISO strings."""

    def parse_value(name, value):
        parser = _PARSERS.get(spec.columns[name])
        return parser(value) if parser and isinstance(value, str) else value

    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist(
        [
            {name: parse_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_input_table(
    warehouse: Warehouse, spec: TableSpec, rows: Iterable[Mapping] = ()
) -> None:
    """Write one of the warehouse's input tables."""
    pq.write_table(
        make_arrow_table(spec, rows), f"{warehouse.inputs}/{spec.name}.parquet"
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_storing(spec: TableSpec, after_writes: int = 0) -> Iterator[None]:
    """Inject a failure after a table's new files are written but before they are committed, and expect it to raise."""
    original_publish = filesystem.publish_text
    write_counter = itertools.count()

    def failing_publish(spark, path, text):
        if f"/{spec.name}/versions/" in path and next(write_counter) >= after_writes:
            raise Stopped(spec.name)
        original_publish(spark, path, text)

    with mock.patch.object(filesystem, "publish_text", failing_publish), pytest.raises(
        Exception, match=spec.name
    ) as exc_info:
        yield
    assert "Stopped" in f"{exc_info.type} {exc_info.value}"


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row over `columns` (default: all). Keys are tuples, or scalars if one column is given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(
        row[0] if len(columns) == 1 else row for row in _iter_row_tuples(table)
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def plans_that_write() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, including staging writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def collect_task_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return its task-end events from the Spark event log."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    with tempfile.TemporaryDirectory() as log_dir:
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
        return [event for event in events if event["Event"] == "SparkListenerTaskEnd"]


def count_io_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of rows that `action` reads from and writes to files."""
    task_metrics = [
        task["Task Metrics"]
        for task in collect_task_events(spark, action)
        if "Task Metrics" in task
    ]
    return sum(
        m["Input Metrics"]["Records Read"] + m["Output Metrics"]["Records Written"]
        for m in task_metrics
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows that a simple filtered scan decodes after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def run_duckdb_sql(
    input_dir: Path | str, sql: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run DuckDB SQL against the input tables in `input_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            if (path := Path(input_dir) / f"{spec.name}.parquet").exists():
                connection.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM '{path}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order. Doubles are compared with a small tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual, expected = actual.select(columns), expected.select(columns)
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]

    actual_counts = Counter(_iter_row_tuples(actual))
    expected_counts = Counter(_iter_row_tuples(expected))
    unexpected, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    )
    assert (
        rows_match
    ), f"{columns}\n{len(unexpected)} unexpected: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"


def _iter_row_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(map(_to_comparable, column.to_pylist()) for column in table.columns))


def _to_comparable(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
