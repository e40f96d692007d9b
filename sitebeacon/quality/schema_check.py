"""Validate the raw source tables against their declared schemas."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.session import run_concurrently
from sitebeacon.sources.reader import (
    BLOCKING_STATUSES,
    Source,
    compare_schemas,
    read_as_delivered,
)
from sitebeacon.sources.schemas import REPORTING_SOURCES


@command
def source_schema_check(
    spark: SparkSession,
    source: Source,
    declared: Mapping[str, Mapping[str, str]] = REPORTING_SOURCES,
) -> DataFrame:
    """Report the schema status and null count of every declared or delivered source column.

    The status is 'ok', 'missing', 'unexpected' or 'retyped'. A missing or retyped column blocks every job that
    publishes from its table. `declared` maps each table to its column types. Every table is scanned once.
    """
    profile_tasks = [
        partial(_profile_table, spark, source, name, schema)
        for name, schema in declared.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, profile_tasks))


def _profile_table(
    spark: SparkSession, source: Source, name: str, declared: Mapping[str, str]
) -> DataFrame:
    raw_df = read_as_delivered(spark, source, name)
    positional_df = raw_df.toDF(*(f"_{index}" for index in range(len(raw_df.columns))))
    null_counts = {
        column.lower(): F.count_if(F.isnull(f"_{index}"))
        for index, column in enumerate(raw_df.columns)
    }
    column_profiles = [
        F.struct(
            F.lit(name).alias("source_table"),
            F.lit(column).alias("column_name"),
            F.lit(status).alias("status"),
            F.lit(status in BLOCKING_STATUSES).alias("blocks_publishing"),
            F.count("*").alias("row_count"),
            null_counts.get(column, F.lit(None)).cast("bigint").alias("null_rows"),
        )
        for column, status in compare_schemas(raw_df, declared).items()
    ]
    return positional_df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )
