"""Streaming jobs that process site milestones, which are resent with every load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.operators.skew import find_hot_keys, skew_aware_left_join
from sitebeacon.plans.site_detail import select_conformed_sites
from sitebeacon.plans.site_lookups import SITE_KEYS
from sitebeacon.sources.reader import read_source
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.streaming.runtime import (
    DEFAULT_BATCHES,
    drop_repeats,
    upsert_streaming_aggregation,
    read_stream,
    run_stream,
)

NEW_SITE_EVENTS = Table(
    "new_site_events",
    """
    hrow_id string, project_id string, int_site_id string, event_type string, event_date timestamp_ntz,
    sponsor_ref_site_nbr string, int_pi_id bigint, site_name string
    """,
)
WEEKLY_MILESTONES = Table(
    "weekly_milestones",
    "week_start date, country_id string, event_type string, milestones bigint",
)


@command
def stream_new_site_events(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated site milestones, enriched with the site number, investigator and site name.

    A milestone with a corrected date counts as a new event. Only new events are joined to the site list.
    """
    warehouse = Warehouse.fed_by(
        spark, source, ["site_facts", "site_master"], output_dir
    )
    conformed_sites = select_conformed_sites(
        read_source(spark, source, "site_master")
    ).drop("pi_name")
    sites = conformed_sites.distinct()
    is_skewed = bool(find_hot_keys(conformed_sites, SITE_KEYS))
    events = (
        read_stream(warehouse, source, "site_facts", batches)
        .filter("feed = 'EVENT'")
        .select("hrow_id", *SITE_KEYS, "event_type", "event_date")
        .transform(drop_repeats)
    )

    def append_batch(new_events: DataFrame, label: str) -> None:
        warehouse.append(
            NEW_SITE_EVENTS,
            skew_aware_left_join(
                new_events, sites, SITE_KEYS, right_is_skewed=is_skewed
            ),
            label,
        )

    run_stream(warehouse, NEW_SITE_EVENTS, events, append_batch, cache=is_skewed)
    return warehouse.read(NEW_SITE_EVENTS)


@command
def stream_weekly_milestones(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain distinct milestone counts by week, country and type. A milestone that changes week counts in both."""
    warehouse = Warehouse.fed_by(spark, source, ["site_facts"], output_dir)
    group_keys = ["week_start", "country_id", "event_type"]
    counts = (
        read_stream(warehouse, source, "site_facts", batches)
        .filter("feed = 'EVENT' AND hrow_id IS NOT NULL AND event_date IS NOT NULL")
        .selectExpr(
            "trunc(event_date, 'week') AS week_start",
            "country_id",
            "event_type",
            "hrow_id",
        )
        .transform(drop_repeats)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("milestones"))
    )
    return upsert_streaming_aggregation(
        warehouse, WEEKLY_MILESTONES, group_keys, counts
    )
