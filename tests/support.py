"""Test helpers for building small inputs and comparing results."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sitebeacon.plain_sql import load_statement
from sitebeacon.sources.schemas import SOURCE_SCHEMAS

_FACILITY_TYPE = pa.struct(
    [(name, pa.string()) for name in ("facility_name", "primary_flag", "active_flag")]
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SOURCE_SCHEMAS["site_master"]["facilities"]: pa.list_(_FACILITY_TYPE),
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_approx = partial(pytest.approx, rel=1e-9, nan_ok=True)

at = datetime.fromisoformat
day = date.fromisoformat


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from flat rows, using Arrow to avoid starting Python workers in tests."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(fields)), schema
    )


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table for source table `name`. Omitted columns are null, and dates may be ISO strings."""
    column_types = SOURCE_SCHEMAS[name]

    def parse_value(column, value):
        parser = _PARSERS.get(column_types[column])
        return parser(value) if parser and isinstance(value, str) else value

    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in column_types.items()
        ]
    )
    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_sources(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the source tables as Parquet and return the directory path. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS | tables:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path_pattern}')"
        )
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df` in a deterministic order, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows column by column, nulls first. Floats only break ties, since they may have rounding errors."""

    def sort_key(row):
        exact_key = [
            (0, "") if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                _approx(value) if isinstance(value, float) else value
                for value in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_statement(result: DataFrame, name: str, source: str) -> int:
    """Assert that `result` matches the schema and rows of plain SQL statement `name`, and return the row count."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(load_statement(name))
        expected_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(result.collect(), expected_rows)
    return len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its jobs."""
    store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in _run_and_get_stage_ids(spark, action)
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the maximum number of shuffle records written by a single task."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        store.taskList(stage, 0, 100_000)
        for stage in _run_and_get_stage_ids(spark, action)
    ]
    tasks = [
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    ]
    return max(
        task.taskMetrics().get().shuffleWriteMetrics().recordsWritten()
        for task in tasks
    )


def _run_and_get_stage_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage for job in jobs for stage in job.stageIds}
    return list(filter(sc.statusTracker().getStageInfo, stage_ids))
