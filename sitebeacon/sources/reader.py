"""Reading the source tables with their declared schemas."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitebeacon.functions.dates import midnight
from sitebeacon.operators.parts import get_rows_per_bucket
from sitebeacon.session import clone_session, run_concurrently
from sitebeacon.sources.schemas import SOURCE_SCHEMAS, source_ddl

Source = str | Mapping[str, DataFrame]
"""A folder with a Parquet file or folder `<table>.parquet` for each table, or DataFrames by table name."""

BLOCKING_STATUSES = ("missing", "retyped")

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# Shuffling a row to its bucket takes far less memory than aggregating or joining it there.
_BUCKETS_PER_SPLIT = 4


class SchemaMismatch(ValueError):
    """A source table differs from its declared schema."""


def source_path(folder: str, name: str) -> str:
    """Return the path of source table `name` in `folder`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read source table `name` with its declared columns, in schema order."""
    if isinstance(source, Mapping):
        return source[name].select(*SOURCE_SCHEMAS[name])
    return spark.read.schema(source_ddl(name)).parquet(source_path(source, name))


def read_in_splits(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Like `read_source`, but scale the number of input splits with the row count, for jobs that shuffle full rows.

    A task buffers all its output for a wide shuffle, and Spark splits files by compressed size, which can give one
    task ten million rows. This uses the row count from the Parquet footers instead. A row group is never split, and
    a table passed as a DataFrame keeps its partitioning.
    """
    df = read_source(spark, source, name)
    if isinstance(source, Mapping):
        return df
    num_splits = math.ceil(
        df.count() / (_BUCKETS_PER_SPLIT * get_rows_per_bucket(spark))
    )
    if num_splits <= int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    # The session that opened the files splits them at execution time. The union binds the result to the caller's session.
    scan = read_source(
        clone_session(spark, {_MIN_PARTITIONS_SETTING: str(num_splits)}), source, name
    )
    return df.limit(0).union(scan)


def read_as_delivered(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read table `name` with its actual schema. A missing table yields a DataFrame with no columns or rows."""
    empty_df = spark.range(0).select()
    if isinstance(source, Mapping):
        return source.get(name, empty_df)
    try:
        return spark.read.parquet(source_path(source, name), mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return empty_df
        raise


def compare_schemas(df: DataFrame, declared_types: Mapping[str, str]) -> dict[str, str]:
    """Map each declared or actual column name, lowercased, to 'ok', 'missing', 'retyped' or 'unexpected'."""
    declared_schema = StructType.fromDDL(
        ", ".join(
            f"`{column}` {data_type}" for column, data_type in declared_types.items()
        )
    )
    expected, actual = (
        {field.name.lower(): field.dataType.simpleString().lower() for field in schema}
        for schema in (declared_schema, df.schema)
    )
    common = {
        column: "ok" if actual[column] == expected[column] else "retyped"
        for column in expected.keys() & actual
    }
    return (
        dict.fromkeys(expected, "missing")
        | dict.fromkeys(actual, "unexpected")
        | common
    )


def validate_source_schemas(
    spark: SparkSession, source: Source, *names: str, strict: bool = False
) -> None:
    """Raise `SchemaMismatch` if a declared column is missing or has changed type. `strict` also rejects extra columns.

    Without this check, reading with the declared schema would silently return nulls for a renamed column.
    """
    tables = run_concurrently(
        spark, [partial(read_as_delivered, spark, source, name) for name in names]
    )
    mismatches = [
        f"{name}.{column} is {status}"
        for name, df in zip(names, tables)
        for column, status in compare_schemas(df, SOURCE_SCHEMAS[name]).items()
        if status in BLOCKING_STATUSES or strict and status != "ok"
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def is_in_loads(load_dates: Iterable[date]) -> Column:
    """Return a filter for the site_facts rows of these loads. The dates are literals, enabling predicate pushdown."""
    return F.col("last_processed_date").isin([midnight(day) for day in load_dates])


def read_load(spark: SparkSession, source: Source, load_date: date) -> DataFrame:
    """Read the site_facts rows whose load timestamp is midnight on `load_date`."""
    return read_source(spark, source, "site_facts").filter(is_in_loads([load_date]))


def read_loads_in_splits(
    spark: SparkSession, source: Source, load_dates: Iterable[date]
) -> DataFrame:
    """Read the site_facts rows of these loads, for jobs that shuffle full rows. See `read_in_splits`."""
    return read_in_splits(spark, source, "site_facts").filter(is_in_loads(load_dates))
