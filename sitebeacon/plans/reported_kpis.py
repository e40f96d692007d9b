"""Raw, category and presentation tables for manager-reported KPIs, built from rating history and comments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import RUN_DATE
from sitebeacon.functions.dates import midnight
from sitebeacon.functions.rag import severity_to_colour, colour_to_severity
from sitebeacon.functions.text import decode
from sitebeacon.operators.latest import get_latest_with_ties
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.plans.kpi_catalog import (
    CALCULATED_OVERALL,
    CATEGORY_ROWS,
    COMMENT_FIELDS,
    KPI_GROUPS,
)
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.warehouse import Table, Warehouse

PLANNING_SYSTEM = "PV"
REPORTED_ATTRIBUTES = (*COMMENT_FIELDS, CALCULATED_OVERALL)
DEFAULT_COMMENT_DATE = date(1900, 1, 1)
NO_COLOUR_NUMBER = 4
NOT_APPLICABLE = "N/A"

_SOURCE_TABLES = ("attribute_history", "plan_structure", "project_mapping", "long_text")

# Output table schemas.
KPI_RAW = Table(
    "kpi_raw",
    """
    project_code varchar(50), event_type varchar(100), event_value varchar(20), event_date timestamp_ntz,
    comments varchar(4000), comments_updated timestamp_ntz, last_processed_date timestamp_ntz
    """,
    format="orc",
)
KPI_CATEGORY_RAW = Table(
    "kpi_category_raw",
    "project_code string, kpi_group string, event_value string, event_date timestamp_ntz",
)
PROJECT_KPI = Table(
    "pd_project_kpi",
    """
    project_code varchar(50), kpi_group varchar(50), event_type varchar(100), event_date timestamp_ntz,
    event_value varchar(20), rag_color_num int, rag_color_char varchar(3), comments varchar(4000),
    comments_updated timestamp_ntz, last_processed_date timestamp_ntz
    """,
    format="orc",
)


@command
def kpi_raw(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish table kpi_raw: each project's latest reported KPI values with their latest comments."""
    warehouse = Warehouse.fed_by(spark, source, _SOURCE_TABLES, output_dir)
    return warehouse.replace(
        KPI_RAW, build_commented_kpis(spark, source, processed_date)
    )


@command
def kpi_category_raw(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Publish table kpi_category_raw: each project's worst RAG status and latest update time per KPI category."""
    warehouse = Warehouse.fed_by(spark, source, _SOURCE_TABLES, output_dir)
    return warehouse.replace(
        KPI_CATEGORY_RAW, roll_up(build_commented_kpis(spark, source))
    )


@command
def project_kpi(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish kpi_raw, kpi_category_raw and pd_project_kpi, which combines their rows and adds RAG colour codes."""
    warehouse = Warehouse.fed_by(spark, source, _SOURCE_TABLES, output_dir)
    kpis = warehouse.replace(
        KPI_RAW, build_commented_kpis(spark, source, processed_date)
    )
    categories = warehouse.replace(KPI_CATEGORY_RAW, roll_up(kpis))
    return warehouse.replace(PROJECT_KPI, present(kpis, categories, processed_date))


@command
def kpi_latest_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest value per attribute and mapped plan, decoded and joined to its master projects.

    Ties are kept. A plan without a project code falls back to its short name. The history is filtered to the
    latest values before any joins.
    """
    history = read_source(spark, source, "attribute_history").filter(
        "action_date IS NOT NULL"
    )
    plan_structure = read_source(spark, source, "plan_structure")
    labels = plan_structure.select("structure_code", "description")
    master_projects = get_master_projects(read_source(spark, source, "project_mapping"))

    latest_values = get_latest_with_ties(
        history, ["structure_code", "alt_structure"], "action_date"
    )
    latest_values = skew_aware_join(
        latest_values, map_plans_to_projects(plan_structure), ["structure_code"]
    )
    latest_values = skew_aware_join(
        latest_values, labels.toDF("alt_structure", "event_type"), ["alt_structure"]
    )
    latest_values = skew_aware_join(
        latest_values, labels.toDF("new_value", "event_value"), ["new_value"], "left"
    )
    return skew_aware_join(
        latest_values.drop("structure_code", "new_value").distinct(),
        master_projects,
        ["project_code"],
    ).selectExpr(
        "alt_structure",
        "project_code",
        "master_proj_id",
        "event_type",
        "event_value",
        "action_date AS event_date",
        f"'{PLANNING_SYSTEM}' AS data_source",
    )


@command
def kpi_latest_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's latest comment per KPI comment field across all its plans, keeping ties."""
    plans = (
        read_source(spark, source, "plan_structure")
        .filter("kind = 'PLAN' AND project_code IS NOT NULL")
        .selectExpr("structure_code AS key2", "project_code")
    )
    raw_comments = (
        read_source(spark, source, "long_text")
        .filter(F.col("key1").isin(*COMMENT_FIELDS.values()))
        .filter("last_updated_on IS NOT NULL")
    )
    comments = skew_aware_join(raw_comments, plans, ["key2"]).selectExpr(
        "project_code",
        "key1 AS comment_field",
        "line_text AS comments",
        "last_updated_on",
    )
    return get_latest_with_ties(
        comments, ["project_code", "comment_field"], "last_updated_on"
    )


def build_commented_kpis(
    spark: SparkSession, source: Source, processed_date: date = RUN_DATE
) -> DataFrame:
    """Build the kpi_raw rows. A project's rows are repeated once for each of its master projects."""
    latest_values = get_latest_reported_values(spark, source).withColumn(
        "comment_field", decode("alt_structure", COMMENT_FIELDS)
    )
    comments = kpi_latest_comments(spark, source).withColumnRenamed(
        "last_updated_on", "comments_updated"
    )
    commented_kpis = skew_aware_join(
        latest_values, comments, ["project_code", "comment_field"], "left"
    )
    return KPI_RAW.conform(
        commented_kpis.withColumn("last_processed_date", midnight(processed_date))
    )


def build_uncommented_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Build the kpi_raw rows with null comments, for jobs that do not need to read the comment text."""
    return KPI_RAW.conform(get_latest_reported_values(spark, source), pad=True)


def get_latest_reported_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest values of the attributes that are reported as KPIs."""
    return kpi_latest_values(spark, source).filter(
        F.col("alt_structure").isin(*REPORTED_ATTRIBUTES)
    )


def map_plans_to_projects(plan_structure: DataFrame) -> DataFrame:
    """Map each plan to the project code its ratings are reported under, falling back to its short name."""
    plans = plan_structure.filter("kind = 'PLAN'")
    return plans.selectExpr(
        "structure_code", "coalesce(project_code, short_name) AS project_code"
    )


def get_master_projects(project_mapping: DataFrame) -> DataFrame:
    """Return the distinct master project ids, including null, for each project mapped from the planning system."""
    planning_mappings = project_mapping.filter(f"child_source = '{PLANNING_SYSTEM}'")
    return planning_mappings.selectExpr(
        "child_proj_id AS project_code", "master_proj_id"
    ).distinct()


def roll_up(kpis: DataFrame) -> DataFrame:
    """Aggregate kpi_raw into the kpi_category_raw rows in a single pass.

    A category is included only if at least one of its KPIs has a RAG status. Its date is the latest rating or
    comment timestamp across all its KPIs, including those without a status.
    """
    categories = F.array(*[_label_if_in_group(group) for group in CATEGORY_ROWS])
    last_commented_at = F.coalesce(
        F.max("comments_updated"), midnight(DEFAULT_COMMENT_DATE)
    )
    return (
        kpis.select("*", F.posexplode(categories).alias("category_row", "kpi_group"))
        .filter("kpi_group IS NOT NULL")
        .groupBy("project_code", "category_row", "kpi_group")
        .agg(
            severity_to_colour(F.max(colour_to_severity("event_value"))).alias(
                "event_value"
            ),
            F.greatest(F.max("event_date"), last_commented_at).alias("event_date"),
        )
        .filter("event_value IS NOT NULL")
        .drop("category_row")
    )


def present(kpis: DataFrame, categories: DataFrame, processed_date: date) -> DataFrame:
    """Build the pd_project_kpi rows: KPIs labelled by group, plus deduplicated categories labelled 'CATEGORY'."""
    detail_rows = kpis.withColumn(
        "kpi_group", F.coalesce(*[_label_if_in_group(group) for group in KPI_GROUPS])
    )
    category_rows = categories.distinct().selectExpr(
        "project_code",
        "'CATEGORY' AS kpi_group",
        "kpi_group AS event_type",
        "event_date",
        "event_value",
        f"'{NOT_APPLICABLE}' AS comments",
    )
    severity = colour_to_severity("event_value")
    return detail_rows.unionByName(category_rows, allowMissingColumns=True).withColumns(
        {
            "rag_color_num": F.coalesce(severity, F.lit(NO_COLOUR_NUMBER)),
            "rag_color_char": F.coalesce(
                F.substring(severity_to_colour(severity), 1, 1), F.lit(NOT_APPLICABLE)
            ),
            "last_processed_date": midnight(processed_date),
        }
    )


def is_in_kpi_group(group: str) -> Column:
    """Return a predicate that is true when event_type is one of the KPIs in `group`."""
    return F.col("event_type").isin(*KPI_GROUPS[group])


def _label_if_in_group(group: str) -> Column:
    return F.when(is_in_kpi_group(group), group)
