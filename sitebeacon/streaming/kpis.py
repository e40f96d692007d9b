"""Streaming jobs that update KPIs from rating changes and data queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.rag import RED, severity_to_colour, query_aging_rag
from sitebeacon.health.ratings import PLAN_KPI_KEYS, get_colour_codes, extract_ratings
from sitebeacon.operators.latest import get_latest_with_ties
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.operators.timelines import merge_sessions, build_timeline
from sitebeacon.plans.computed_kpis import compute_aged_query_percent
from sitebeacon.sources.keyed_table import KeyedTable
from sitebeacon.sources.reader import read_source
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.sources.workspace import cached
from sitebeacon.streaming.runtime import (
    DEFAULT_BATCHES,
    drop_repeats,
    upsert_streaming_aggregation,
    read_stream,
    run_stream,
)

CURRENT_VALUES = Table(
    "kpi_current_values",
    "structure_code string, alt_structure string, new_value string, event_value string, action_date timestamp_ntz",
)
RATINGS = Table(
    "kpi_ratings",
    "structure_code string, alt_structure string, action_date timestamp_ntz, severity int",
)
ESCALATIONS = Table(
    "kpi_escalations",
    "structure_code string, alt_structure string, turned_red_at timestamp_ntz, previous_colour string",
)
REVIEW_SESSIONS = Table(
    "kpi_review_sessions",
    "structure_code string, session_start timestamp_ntz, session_end timestamp_ntz, changes bigint",
)
CURRENT_QUERY_AGING = Table(
    "query_aging_kpi_current", "project_id string, kpi_rag string, value double"
)


@command
def stream_kpi_current_values(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest value of each plan attribute, including ties. Older values never overwrite newer ones."""
    warehouse = Warehouse.fed_by(
        spark, source, ["attribute_history", "plan_structure"], output_dir
    )
    table = KeyedTable(warehouse, CURRENT_VALUES, PLAN_KPI_KEYS)
    value_labels = read_source(spark, source, "plan_structure").selectExpr(
        "structure_code AS new_value", "description AS event_value"
    )
    changes = read_stream(warehouse, source, "attribute_history", batches).filter(
        "structure_code IS NOT NULL AND alt_structure IS NOT NULL AND action_date IS NOT NULL"
    )

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        latest = get_latest_with_ties(
            existing.drop("event_value").unionByName(incoming),
            PLAN_KPI_KEYS,
            "action_date",
        )
        return skew_aware_join(latest, value_labels, ["new_value"], "left")

    run_stream(
        warehouse,
        CURRENT_VALUES,
        changes,
        lambda batch, label: table.merge(batch, merge_latest, label),
    )
    return table.read()


@command
def stream_kpi_escalations(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain an alert table with one row for each time a reported KPI turned red.

    A late-arriving rating can fall anywhere in a KPI's history and invalidate the next alert, so the rating
    history is stored too. Each batch recomputes the alerts for the affected KPIs and writes those that changed.
    """
    warehouse = Warehouse.fed_by(
        spark, source, ["attribute_history", "plan_structure"], output_dir
    )
    history = KeyedTable(warehouse, RATINGS, PLAN_KPI_KEYS)
    alerts = KeyedTable(warehouse, ESCALATIONS, PLAN_KPI_KEYS)
    colours = get_colour_codes(read_source(spark, source, "plan_structure"))

    def process_batch(batch: DataFrame, label: str) -> None:
        new_ratings = extract_ratings(batch, colours)
        history.add(new_ratings.withColumn("copies", F.lit(1)), label)
        with cached(history.read(new_ratings)) as ratings:
            alerts.merge(new_ratings, lambda *_: find_escalations(ratings), label)

    run_stream(
        warehouse,
        ESCALATIONS,
        read_stream(warehouse, source, "attribute_history", batches),
        process_batch,
    )
    return alerts.read()


@command
def stream_kpi_review_sessions(
    spark: SparkSession,
    source: str,
    *,
    gap_minutes: int = 30,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each plan's rating changes, starting a new review session after a gap longer than `gap_minutes`.

    Without a watermark, Spark's session window can only emit all sessions after every batch. Instead, this job
    deduplicates the stream and merges new rows into stored sessions within the gap. A late row may merge two sessions.
    """
    warehouse = Warehouse.fed_by(spark, source, ["attribute_history"], output_dir)
    keys = ["structure_code"]
    gap = timedelta(minutes=gap_minutes)
    table = KeyedTable(warehouse, REVIEW_SESSIONS, keys)
    changes = (
        read_stream(warehouse, source, "attribute_history", batches)
        .filter("structure_code IS NOT NULL AND action_date IS NOT NULL")
        .transform(drop_repeats)
        .selectExpr(
            "structure_code",
            "action_date AS session_start",
            "action_date AS session_end",
            "1L AS changes",
        )
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        bounds = batch.groupBy(*keys).agg(
            (F.min("session_start") - gap).alias("since"),
            (F.max("session_end") + gap).alias("until"),
        )
        overlapping = skew_aware_join(table.read(bounds), bounds, keys).filter(
            "session_end >= since AND session_start <= until"
        )
        with cached(overlapping.drop("since", "until")) as existing:
            table.revise(
                existing,
                lambda _: merge_sessions(
                    existing.unionByName(batch), keys, "changes", gap
                ),
                label,
            )

    run_stream(warehouse, REVIEW_SESSIONS, changes, process_batch, cache=True)
    return table.read()


@command
def stream_query_aging_kpi(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the query aging KPI as data queries arrive. Streaming state is a few counters per project."""
    warehouse = Warehouse.fed_by(spark, source, ["data_queries"], output_dir)
    percentages = compute_aged_query_percent(
        read_stream(warehouse, source, "data_queries", batches)
    )
    ratings = percentages.withColumn("kpi_rag", query_aging_rag(F.col("value")))
    return upsert_streaming_aggregation(
        warehouse, CURRENT_QUERY_AGING, ["project_id"], ratings
    )


def find_escalations(ratings: DataFrame) -> DataFrame:
    """Return the red ratings whose previous rating is missing or not red."""
    return (
        build_timeline(ratings, PLAN_KPI_KEYS, "action_date", "severity")
        .filter(f"severity = {RED} AND previous_value IS DISTINCT FROM {RED}")
        .select(*PLAN_KPI_KEYS, "action_date", severity_to_colour("previous_value"))
        .toDF(*PLAN_KPI_KEYS, "turned_red_at", "previous_colour")
    )
