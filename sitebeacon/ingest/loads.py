"""Ingestion of milestone and visit loads. Each load is a full snapshot of the source rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import FULL_LOADS, PREVIOUS_LOAD, RUN_DATE
from sitebeacon.operators.latest import get_max_row_per_key
from sitebeacon.operators.parts import KeyBuckets, get_bucket_keys
from sitebeacon.operators.skew import repeat_rows
from sitebeacon.plans.site_detail import VISIT_TYPES, is_from_known_system
from sitebeacon.sources.reader import (
    Source,
    validate_source_schemas,
    is_in_loads,
    read_load,
    read_loads_in_splits,
    read_source,
)
from sitebeacon.sources.schemas import SOURCE_SCHEMAS, source_ddl
from sitebeacon.sources.warehouse import Table, Warehouse

_FACT_DDL = source_ddl("site_facts")
_LOAD_DATE = "to_date(last_processed_date)"
_CONTENT_COLUMNS = [
    column
    for column in SOURCE_SCHEMAS["site_facts"]
    if column not in ("hrow_id", "last_processed_date")
]

ACCEPTED_FACTS = Table(
    "site_facts_accepted",
    f"{_FACT_DDL}, times_received bigint",
    partition_by=_LOAD_DATE,
)
QUARANTINED_FACTS = Table(
    "site_facts_quarantine", f"{_FACT_DDL}, outcome string", partition_by=_LOAD_DATE
)
CURRENT_FACTS = Table(
    "site_facts_current",
    """
    hrow_id string, feed string, project_id string, int_site_id string, country_id string, event_type string,
    data_source string, visit_id string, event_date timestamp_ntz, first_seen date, last_seen date, is_deleted boolean
    """,
)


@command
def site_facts_intake(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the milestone and visit feeds, store valid rows by load date and quarantine the rest with a reason.

    Fails on a schema mismatch. Each batch is merged into the existing partitions for its load dates, keeping each
    row's highest occurrence count in any single batch, so late-arriving rows are added and reruns are idempotent.
    Returns the stored row counts for those loads by feed and outcome.
    """
    validate_source_schemas(spark, source, "site_facts", strict=True)
    warehouse = Warehouse(spark, output_dir)
    facts = read_source(spark, source, "site_facts")
    load_dates = [
        load_date for (load_date,) in facts.selectExpr(_LOAD_DATE).distinct().collect()
    ]

    valid = _merge_received_counts(
        warehouse.read(ACCEPTED_FACTS, load_dates),
        facts.filter(_first_failed_rule().isNull()),
    )
    warehouse.replace_partitions(ACCEPTED_FACTS, valid, load_dates)
    accepted = warehouse.read(ACCEPTED_FACTS, load_dates)

    quarantined = warehouse.read(QUARANTINED_FACTS, load_dates).filter(
        "outcome <> 'repeat'"
    )
    invalid = _merge_received_counts(
        quarantined.withColumn("times_received", F.lit(1)),
        facts.filter(_first_failed_rule().isNotNull()),
    )
    rejected = invalid.withColumn("outcome", _first_failed_rule()).union(
        accepted.selectExpr(*facts.columns, "times_received - 1", "'repeat'")
    )
    warehouse.replace_partitions(
        QUARANTINED_FACTS, repeat_rows(rejected, "times_received"), load_dates
    )
    return (
        accepted.selectExpr(*facts.columns, "'accepted' AS outcome")
        .unionByName(warehouse.read(QUARANTINED_FACTS, load_dates))
        .groupBy(F.expr(f"{_LOAD_DATE} AS load_date"), "feed", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


@command
def site_facts_merge(
    spark: SparkSession,
    source: Source,
    *,
    load_dates: Sequence[date] = FULL_LOADS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge successive full loads into a current-state table with soft deletes.

    The table is committed after each load, labelled with the load date. Loads up to that date are skipped, so an
    interrupted run resumes from its last commit.
    """
    warehouse = Warehouse.fed_by(spark, source, ["site_facts"], output_dir)
    for load_date in sorted(load_dates):
        last_applied = warehouse.last_commit(CURRENT_FACTS).label
        if last_applied is None or date.fromisoformat(last_applied) < load_date:
            merged = apply_load(
                warehouse.read(CURRENT_FACTS),
                read_load(spark, source, load_date),
                load_date,
            )
            warehouse.replace(CURRENT_FACTS, merged, label=load_date.isoformat())
    return warehouse.read(CURRENT_FACTS)


@command
def site_load_diff(
    spark: SparkSession,
    source: Source,
    *,
    old_load: date = PREVIOUS_LOAD,
    new_load: date = RUN_DATE,
) -> DataFrame:
    """Find the milestones and visits that were inserted, deleted or updated between two loads.

    An id is updated if its set of rows differs between the loads. Each side shows the id's latest event date. The
    grouping keys are nearly unique within a load, so ids are split into fixed-size buckets before aggregating.
    """
    facts = read_loads_in_splits(spark, source, [old_load, new_load]).filter(
        "hrow_id IS NOT NULL"
    )
    return KeyBuckets("hrow_id", facts).apply(
        facts, lambda df: _diff_loads(df, old_load, new_load)
    )


@command
def load_completeness(
    spark: SparkSession, source: Source, *, min_share: float = 0.9
) -> DataFrame:
    """Check whether each load of each feed looks complete enough to be used as the processed date.

    The latest timestamp may belong to a load still in progress. A load is complete if its row count is at least
    `min_share` of the previous complete load's; the first is assumed complete. Rows with a non-midnight timestamp
    are counted as `stray_rows`: they never reach a reporting table and do not count as a load. Each window
    partition has only one row per day.
    """
    prior_loads_window = (
        Window.partitionBy("feed")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_complete(row_count: Column, baseline_count: Column) -> Column:
        return F.coalesce(
            F.try_divide(row_count, baseline_count) >= min_share, F.lit(True)
        ) & (row_count > 0)

    baseline_count = F.aggregate(
        "earlier",
        F.lit(0).cast("bigint"),
        lambda acc, count: F.when(is_complete(count, acc), count).otherwise(acc),
    )
    at_midnight = f"last_processed_date = CAST({_LOAD_DATE} AS timestamp_ntz)"
    return (
        read_source(spark, source, "site_facts")
        .filter("last_processed_date IS NOT NULL")
        .groupBy(F.expr(f"{_LOAD_DATE} AS load_date"), "feed")
        .agg(
            F.expr(f"count_if({at_midnight}) AS load_rows"),
            F.expr(f"count_if(NOT {at_midnight}) AS stray_rows"),
        )
        .withColumn("earlier", F.collect_list("load_rows").over(prior_loads_window))
        .withColumn("share_of_earlier", F.try_divide("load_rows", baseline_count))
        .withColumn("is_complete", is_complete(F.col("load_rows"), baseline_count))
        .drop("earlier")
    )


def apply_load(current: DataFrame, load: DataFrame, load_date: date) -> DataFrame:
    """Apply upserts and soft deletes in one aggregation. Duplicate ids in the load resolve to the maximum row."""
    load_date_lit = F.lit(load_date)
    incoming = load.filter("hrow_id IS NOT NULL").withColumns(
        {"first_seen": load_date_lit, "last_seen": load_date_lit}
    )
    versions = current.unionByName(incoming, allowMissingColumns=True)
    merged = get_max_row_per_key(
        versions,
        ["hrow_id"],
        ["last_seen", *_CONTENT_COLUMNS],
        F.min("first_seen").alias("first_seen"),
    )
    return merged.withColumn("is_deleted", F.col("last_seen") < load_date_lit)


def _diff_loads(facts: DataFrame, old_load: date, new_load: date) -> DataFrame:
    return (
        facts.groupBy("hrow_id", *_CONTENT_COLUMNS, *get_bucket_keys(facts))
        .agg(
            F.bool_or(is_in_loads([old_load])).alias("in_old"),
            F.bool_or(is_in_loads([new_load])).alias("in_new"),
        )
        .groupBy("hrow_id", *get_bucket_keys(facts))
        .agg(
            F.expr("""
                CASE WHEN NOT any(in_old) THEN 'insert' WHEN NOT any(in_new) THEN 'delete'
                     WHEN any(in_old <> in_new) THEN 'update' END AS change_type
                """),
            F.expr("max(event_date) FILTER (WHERE in_old) AS old_event_date"),
            F.expr("max(event_date) FILTER (WHERE in_new) AS new_event_date"),
        )
        .filter("change_type IS NOT NULL")
    )


def _merge_received_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each distinct row with the greater of its existing `times_received` and its count in `incoming`."""
    existing_counts = existing.selectExpr(
        *incoming.columns, "times_received AS before", "0 AS now"
    )
    combined = existing_counts.union(incoming.selectExpr("*", "0", "1"))
    return combined.groupBy(*incoming.columns).agg(
        F.expr("greatest(sum(before), sum(now)) AS times_received")
    )


def _first_failed_rule() -> Column:
    """Return the name of the first validation rule that a row fails, or null for a valid row."""
    is_missing_key = "hrow_id IS NULL OR project_id IS NULL OR int_site_id IS NULL OR (feed = 'VISIT' AND visit_id IS NULL)"
    is_known_visit_type = F.col("event_type").isin(*VISIT_TYPES).eqNullSafe(True)
    return (
        F.when(F.expr(is_missing_key), "missing_key")
        .when(F.isnull("last_processed_date"), "no_load_date")
        .when(~is_from_known_system(), "unknown_source")
        .when(F.expr("feed = 'VISIT'") & ~is_known_visit_type, "unknown_visit_type")
    )
