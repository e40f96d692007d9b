"""Audits of the source tables for data quality issues that distort the reporting tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.sources.reader import Source, read_source

# Validation rules for visit report versions. Each predicate is true when its rule is violated.
REPORT_RULES = {
    "ends_before_start": "visit_end_date < visit_start_date",
    "draft_before_creation": "first_draft < mvr_created",
    "completed_before_end": "mvr_completion_date < visit_end_date",
    "self_approved": "visit_approved_by_id = visit_monitoring_cra",
    "completed_without_draft": "mvr_completion_date IS NOT NULL AND first_draft IS NULL",
    "completed_without_reviewer": "mvr_completion_date IS NOT NULL AND visit_approved_by_id IS NULL",
}

# The width of the output column that each source column is written to.
OUTPUT_WIDTHS = {
    "site_facts": {
        "hrow_id": 256,
        "project_id": 15,
        "int_site_id": 31,
        "country_id": 3,
        "event_type": 60,
        "data_source": 5,
    },
    "site_history": {"sponsor_ref_site_nbr": 64},
    "site_master": {"facility_name": 60},
    "visit_reports": {"visit_mode": 10, "dos": 10},
    "long_text": {"line_text": 4000},
}


@dataclass(frozen=True)
class LinkEnd:
    """One side of a foreign key relationship: the `key` columns of `table`, filtered by `condition`."""

    table: str
    key: str
    condition: str = "true"


# The foreign key relationships that the reporting jobs join on, as (referencing, target) pairs.
LINKS = {
    "fact_site": (
        LinkEnd("site_facts", "project_id, int_site_id"),
        LinkEnd("site_history", "project_code, int_site_id"),
    ),
    "visit_report": (
        LinkEnd("site_facts", "project_id, int_site_id, visit_id", "feed = 'VISIT'"),
        LinkEnd("visit_reports", "project_code, int_site_id, int_site_visit_id"),
    ),
    "site_contact": (
        LinkEnd("site_history", "string(int_pi_id), event_source"),
        LinkEnd(
            "persons", "string(person_id), event_source", "person_role = 'CONTACT'"
        ),
    ),
    "report_monitor": (
        LinkEnd("visit_reports", "string(visit_monitoring_cra)"),
        LinkEnd("persons", "string(person_id)", "person_role = 'RESOURCE'"),
    ),
    "rating_plan": (
        LinkEnd("attribute_history", "structure_code"),
        LinkEnd("plan_structure", "structure_code", "kind = 'PLAN'"),
    ),
    "comment_plan": (
        LinkEnd("long_text", "key2"),
        LinkEnd("plan_structure", "structure_code", "kind = 'PLAN'"),
    ),
    "rating_value": (
        LinkEnd("attribute_history", "new_value"),
        LinkEnd("plan_structure", "structure_code"),
    ),
}


@command
def visit_report_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Find visit reports with out-of-order dates or a missing or invalid sign-off.

    Returns one row per report and violated rule, with the number of distinct versions that violate it. Valid
    versions are filtered out at the scan.
    """
    violation_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in REPORT_RULES.items()
    )
    return (
        read_source(spark, source, "visit_reports")
        .filter(" OR ".join(f"({condition})" for condition in REPORT_RULES.values()))
        .distinct()
        .selectExpr(
            "int_site_visit_id", f"explode(array({violation_exprs})) AS rule_name"
        )
        .filter("rule_name IS NOT NULL")
        .groupBy("int_site_visit_id", "rule_name")
        .agg(F.count("*").alias("versions"))
    )


@command
def source_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting null and orphaned foreign keys on the reporting jobs' joins.

    Both sides of all links are unioned and aggregated by key. There is no join, so hot keys add no extra cost.
    """

    def read_keys(link: str, end: LinkEnd, is_target: bool) -> DataFrame:
        df = read_source(spark, source, end.table).filter(end.condition)
        return df.selectExpr(
            f"'{link}' AS link", f"array({end.key}) AS key", f"{is_target} AS is_target"
        )

    key_dfs = [
        read_keys(link, end, is_target)
        for link, pair in LINKS.items()
        for end, is_target in zip(pair, (False, True))
    ]
    placeholders = _build_placeholder_rows(
        spark, [f"'{link}', CAST(array() AS array<string>), true" for link in LINKS]
    )
    return (
        reduce(DataFrame.union, [*key_dfs, placeholders])
        .groupBy("link", "key")
        .agg(
            F.expr("count_if(NOT is_target) AS referrers"),
            F.expr("any(is_target) AS is_known"),
        )
        .selectExpr(
            "*",
            "array_contains(transform(key, part -> part IS NULL), true) AS is_incomplete",
        )
        .groupBy("link")
        .agg(
            F.expr("sum(referrers) AS source_rows"),
            F.expr("sum(IF(is_incomplete, referrers, 0)) AS null_key_rows"),
            F.expr("sum(IF(is_incomplete OR is_known, 0, referrers)) AS orphan_rows"),
            F.expr("count_if(NOT (is_incomplete OR is_known)) AS orphan_keys"),
        )
    )


@command
def truncation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source values that exceed their output column's width, and those that collide after truncation."""
    long_values = [
        _extract_long_values(read_source(spark, source, table), table)
        for table in OUTPUT_WIDTHS
    ]
    placeholders = _build_placeholder_rows(
        spark,
        [
            f"'{table}.{column}', {width}, string(NULL), int(NULL), 0L"
            for table, widths in OUTPUT_WIDTHS.items()
            for column, width in widths.items()
        ],
    )
    return (
        reduce(DataFrame.union, [*long_values, placeholders])
        .groupBy("source_column", "width", "value")
        .agg(
            F.expr("max(length) AS length"),
            F.expr("sum(IF(length > width, occurrences, 0)) AS cut_rows"),
        )
        .groupBy("source_column", "width", F.expr("left(value, width)"))
        .agg(
            F.expr("max(length) AS length"),
            F.expr("sum(cut_rows) AS cut_rows"),
            F.expr("count_if(length > width) AS cut_values"),
            F.expr("count(value) AS alike"),
        )
        .groupBy("source_column", "width")
        .agg(
            F.expr("max(length) AS max_length"),
            F.expr("sum(cut_rows) AS cut_rows"),
            F.expr("sum(cut_values) AS cut_values"),
            F.expr("sum(IF(alike > 1, alike, 0)) AS colliding_values"),
        )
    )


@command
def site_number_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find sites with multiple sponsor site numbers, counting null as a distinct value.

    Each extra number duplicates the site's rows in the site detail and inflates its outstanding report count. Only
    a site's distinct numbers are collected, and the result has to list those anyway.
    """
    return (
        read_source(spark, source, "site_history")
        .filter("project_code IS NOT NULL AND int_site_id IS NOT NULL")
        .groupBy("project_code", "int_site_id")
        .agg(
            F.expr("collect_set(sponsor_ref_site_nbr) AS numbers"),
            F.expr("any(sponsor_ref_site_nbr IS NULL) AS has_null"),
        )
        .selectExpr(
            "project_code",
            "int_site_id",
            "size(numbers) + bigint(has_null) AS variants",
            "array_join(sort_array(numbers), '|') AS site_numbers",
            "has_null",
        )
        .filter("variants > 1")
    )


def _extract_long_values(df: DataFrame, table: str) -> DataFrame:
    """Aggregate and unpivot the values of a table's audited columns in a single scan.

    A value shorter than its output width cannot be truncated or collide. It is replaced with null, so most rows
    collapse into one group that retains only their maximum length.
    """
    widths = OUTPUT_WIDTHS[table]
    long_value_exprs = [
        F.expr(f"IF(length({name}) >= {width}, {name}, NULL) AS {name}")
        for name, width in widths.items()
    ]
    stack_args = ", ".join(
        f"'{table}.{name}', {width}, {name}, {name}_length"
        for name, width in widths.items()
    )
    return (
        df.groupBy(*long_value_exprs)
        .agg(
            F.expr("count(*) AS occurrences"),
            *[F.expr(f"max(length({name})) AS {name}_length") for name in widths],
        )
        .selectExpr(
            f"stack({len(widths)}, {stack_args}) AS (source_column, width, value, length)",
            "occurrences",
        )
    )


def _build_placeholder_rows(spark: SparkSession, row_literals: list[str]) -> DataFrame:
    """Build placeholder rows from SQL literals, so empty tables still appear in an audit without affecting counts."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"stack({len(row_literals)}, {', '.join(row_literals)})"
    )
