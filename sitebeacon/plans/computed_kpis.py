"""KPIs computed from a single operational table: change orders, payments, data queries and data entry."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.dates import midnight
from sitebeacon.functions.rag import (
    change_order_rag,
    data_entry_rag,
    payment_rag,
    query_aging_rag,
)
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.warehouse import Table, Warehouse

IS_AGED_QUERY = "query_age > 30"
IS_CHANGE_ORDER = "record_type_name = 'Change Order'"

_RATING_SCHEMA_TEMPLATE = "kpi_rag string, value {}, last_processed_date timestamp_ntz"
CHANGE_ORDER_KPI = Table(
    "co_status_kpi", f"project_id string, {_RATING_SCHEMA_TEMPLATE.format('int')}"
)
PAYMENTS_KPI = Table(
    "investigator_payments_kpi",
    f"project_number string, {_RATING_SCHEMA_TEMPLATE.format('double')}",
)
QUERY_AGING_KPI = Table(
    "query_aging_kpi", f"project_id string, {_RATING_SCHEMA_TEMPLATE.format('double')}"
)
DATA_ENTRY_KPI = Table(
    "site_data_entry_kpi",
    f"project_id string, {_RATING_SCHEMA_TEMPLATE.format('double')}",
)


@command
def change_order_kpi(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table co_status_kpi: each project rated by the age of its unsigned change orders."""
    warehouse = Warehouse.fed_by(spark, source, ["project_contracts"], output_dir)
    ratings = rate_change_orders(
        read_source(spark, source, "project_contracts"), as_of, processed_date
    )
    return warehouse.replace(CHANGE_ORDER_KPI, ratings)


@command
def investigator_payments_kpi(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table investigator_payments_kpi: every investigator payment score with its RAG status."""
    warehouse = Warehouse.fed_by(spark, source, ["scorecards"], output_dir)
    ratings = rate_payments(read_source(spark, source, "scorecards"), processed_date)
    return warehouse.replace(PAYMENTS_KPI, ratings)


@command
def query_aging_kpi(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table query_aging_kpi: each project rated by the percentage of its data queries older than 30 days."""
    warehouse = Warehouse.fed_by(spark, source, ["data_queries"], output_dir)
    ratings = rate_query_aging(
        read_source(spark, source, "data_queries"), processed_date
    )
    return warehouse.replace(QUERY_AGING_KPI, ratings)


@command
def site_data_entry_kpi(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table site_data_entry_kpi: each project rated by its median time to data entry."""
    warehouse = Warehouse.fed_by(spark, source, ["scorecards"], output_dir)
    ratings = rate_data_entry(read_source(spark, source, "scorecards"), processed_date)
    return warehouse.replace(DATA_ENTRY_KPI, ratings)


def rate_change_orders(
    contracts: DataFrame, as_of: date, processed_date: date
) -> DataFrame:
    """Return a RAG status for each distinct age, in calendar days, of a project's unsigned change orders."""
    ages = (
        contracts.filter(f"{IS_CHANGE_ORDER} AND execution_date IS NULL")
        .select("project_code", F.datediff(F.lit(as_of), "contract_initiation_date"))
        .toDF("project_id", "value")
        .distinct()
    )
    return _with_rag_status(ages, change_order_rag(F.col("value")), processed_date)


def rate_payments(scorecards: DataFrame, processed_date: date) -> DataFrame:
    """Return a RAG status for each payment score, keeping duplicates."""
    scores = scorecards.filter("card = 'PAYMENTS'").selectExpr(
        "project_id AS project_number", "total_score AS value"
    )
    return _with_rag_status(scores, payment_rag(F.col("value")), processed_date)


def rate_query_aging(data_queries: DataFrame, processed_date: date) -> DataFrame:
    """Return a RAG status for each project with data queries."""
    return _with_rag_status(
        compute_aged_query_percent(data_queries),
        query_aging_rag(F.col("value")),
        processed_date,
    )


def rate_data_entry(scorecards: DataFrame, processed_date: date) -> DataFrame:
    """Return a RAG status for each distinct median time to data entry reported for a project."""
    medians = (
        scorecards.filter("card = 'DATA_ENTRY'")
        .selectExpr("project_id", "project_median_tde AS value")
        .distinct()
    )
    return _with_rag_status(medians, data_entry_rag(F.col("value")), processed_date)


def compute_aged_query_percent(data_queries: DataFrame) -> DataFrame:
    """Compute each project's percentage of aged queries as `value`, counting only non-null query ids.

    `value` is null rather than 0 for a project with no aged rows, and is always null for a null project_id.
    Supports both batch and streaming input.
    """
    percent_expr = f"""
        CASE WHEN project_id IS NOT NULL AND any({IS_AGED_QUERY})
        THEN try_divide(100 * count(query_id) FILTER (WHERE {IS_AGED_QUERY}), count(query_id)) END AS value
    """
    return data_queries.groupBy("project_id").agg(F.expr(percent_expr))


def _with_rag_status(df: DataFrame, status: Column, processed_date: date) -> DataFrame:
    return df.withColumns(
        {"kpi_rag": status, "last_processed_date": midnight(processed_date)}
    )
