"""Build the site detail table: a load's milestones and visits with investigator, facility and sponsor site number.

Facts, report versions and site descriptions are deduplicated before they are joined, so duplicates never fan out
and the wide result is distinct without another shuffle. Every step is keyed by site, so each table is shuffled
only once. The exception is skewed sites that are too large for one task, whose rows are reshuffled at each step.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import FULL_LOADS, RUN_DATE
from sitebeacon.functions.dates import midnight
from sitebeacon.functions.text import clean_site_name, decode, format_last_first
from sitebeacon.operators.parts import (
    KEY_HASH_COLUMN,
    BUCKET_COLUMN,
    KeyBuckets,
    join_in_parts,
)
from sitebeacon.operators.skew import (
    skew_aware_join,
    find_hot_keys,
    skew_aware_left_join,
)
from sitebeacon.operators.snapshots import pack_snapshots, unpack_snapshots
from sitebeacon.plans.site_lookups import (
    NUMBERED_SITE_KEYS,
    SITE_KEYS,
    UNNUMBERED,
    VISIT,
    SiteLookups,
)
from sitebeacon.sources.reader import (
    Source,
    read_in_splits,
    read_load,
    read_loads_in_splits,
    read_source,
)
from sitebeacon.sources.warehouse import Table, Warehouse

# The display name of each trial management system.
SYSTEM_NAMES = {"MC": "Medidata CTMS", "IC": "Impact CTMS"}

# The reporting code of each visit type: qualification, initiation, monitoring, contact and close-out.
VISIT_TYPES = {"SQV": "PSSV", "SIV": "SIV", "SMV": "IMV", "SMC": "SMC", "SCV": "COV"}

# The published schema. Dashboards expect high, low, ceiling and value, although no feed populates them.
SITE_DETAIL = Table(
    "pd_site_detail",
    """
    hrow_id varchar(256), project_id varchar(15), int_site_id varchar(31), sponsor_ref_site_nbr varchar(64),
    int_pi_id bigint, country_id varchar(3), pi_name varchar(37), site_name varchar(60), event_type varchar(60),
    data_source_disp varchar(5), data_source varchar(32), event_date timestamp_ntz,
    last_processed_date timestamp_ntz, high int, low int, ceiling int, value int, planned_date date,
    visit_id varchar(64), visit_mode varchar(10), reviewer varchar(50), visit_start_date timestamp_ntz,
    visit_end_date timestamp_ntz, sys_update_date timestamp_ntz, days_on_site varchar(10), monitor varchar(1000),
    report_submission_date timestamp_ntz, report_creation_date timestamp_ntz, report_completion_date timestamp_ntz
    """,
    format="orc",
)
SITE_DETAIL_REPLICA = replace(SITE_DETAIL, name="pd_site_detail_replica")
SITE_DETAIL_HISTORY = replace(
    SITE_DETAIL,
    name="pd_site_detail_history",
    partition_by="to_date(last_processed_date)",
)

DETAIL_SOURCES = (
    "site_facts",
    "visit_reports",
    "persons",
    "site_history",
    "site_master",
)
IS_OPEN_REPORT = "visit_end_date IS NOT NULL AND report_completion_date IS NULL"

_NON_VISIT_COLUMNS = {
    "sponsor_ref_site_nbr",
    "int_pi_id",
    "pi_name",
    "site_name",
    "high",
    "low",
    "ceiling",
    "value",
}
_VISIT_DETAIL_COLUMNS = [
    column for column in SITE_DETAIL.types if column not in _NON_VISIT_COLUMNS
]


@command
def site_detail(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Publish table pd_site_detail: one load's milestones and visits with investigator, facility and site number."""
    warehouse = Warehouse.fed_by(spark, source, DETAIL_SOURCES, output_dir)
    detail = build_site_detail(
        spark, source, read_loads_in_splits(spark, source, [processed_date])
    )
    return warehouse.replace(SITE_DETAIL, detail)


@command
def site_detail_replica(
    spark: SparkSession,
    source: Source,
    *,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Publish table pd_site_detail_replica: one load's milestones, enriched from the conformed site list."""
    warehouse = Warehouse.fed_by(
        spark, source, ["site_facts", "site_master"], output_dir
    )
    replica = build_replica(
        read_load(spark, source, processed_date),
        read_source(spark, source, "site_master"),
    )
    return warehouse.replace(SITE_DETAIL_REPLICA, replica)


@command
def site_detail_backfill(
    spark: SparkSession,
    source: Source,
    *,
    processed_dates: Sequence[date] = FULL_LOADS,
    output_dir: str | None = None
) -> DataFrame:
    """Backfill the site detail history for several loads and publish the latest as pd_site_detail.

    All dates are built in one pass and overwrite only their own partitions. Backfilling an old date does not
    replace a newer published load. Returns row, site and visit counts per date and project for the whole history.
    """
    warehouse = Warehouse.fed_by(spark, source, DETAIL_SOURCES, output_dir)
    facts = read_loads_in_splits(spark, source, processed_dates)
    history = build_site_detail(spark, source, facts, processed_dates)
    warehouse.replace_partitions(SITE_DETAIL_HISTORY, history, processed_dates)
    _publish_latest_load(warehouse)
    return (
        warehouse.read(SITE_DETAIL_HISTORY)
        .groupBy("last_processed_date", "project_id")
        .agg(
            F.count("*").alias("detail_rows"),
            F.count_distinct("int_site_id").alias("sites"),
            F.count_distinct("visit_id").alias("visits"),
        )
    )


@command
def site_milestone_details(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Return the site detail rows for one load's milestones, excluding visits."""
    return build_milestone_detail(
        spark, source, read_load(spark, source, processed_date)
    )


@command
def site_visit_details(
    spark: SparkSession, source: Source, *, processed_date: date = RUN_DATE
) -> DataFrame:
    """Return one load's visits with their decoded type and all report versions, including monitor and reviewer."""
    visits = _normalize_facts(
        read_load(spark, source, processed_date).filter("feed = 'VISIT'")
    )
    lookups = SiteLookups(spark, source, measure=["persons", "visit_reports"])
    return _with_system_name(
        _join_report_versions(visits.distinct(), lookups)
    ).selectExpr(*_VISIT_DETAIL_COLUMNS)


def build_site_detail(
    spark: SparkSession, source: Source, facts: DataFrame, loads: Sequence[date] = ()
) -> DataFrame:
    """Build the site detail rows for `facts`, which may span several loads.

    A fact yields one row per report version, site profile and site number, and is dropped if its site is missing
    from the site history. Strings are truncated last, so rows that differ only beyond a column's width are not merged.
    If `loads` lists every load date in `facts`, a fact that appears in several loads is joined only once.
    """
    persons = {"persons": read_source(spark, source, "persons")}
    tables = {
        name: read_in_splits(spark, source, name)
        for name in ("visit_reports", "site_history", "site_master")
    }
    sites = KeyBuckets("int_site_id", facts, *tables.values())
    unskewed_tables = persons | {
        name: sites.light_rows(df) for name, df in tables.items()
    }
    detail = _join_unskewed_sites(
        facts, SiteLookups(spark, unskewed_tables, measure=["persons"]), sites, loads
    )
    if sites.has_heavy_keys:
        skewed_tables = persons | {
            name: sites.heavy_rows(df) for name, df in tables.items()
        }
        lookups = SiteLookups(
            spark, skewed_tables, measure=["persons", "site_master", "visit_reports"]
        )
        detail = detail.unionByName(
            _join_report_versions(
                _join_site_descriptions(sites.heavy_rows(facts), lookups), lookups
            )
        )
    return SITE_DETAIL.conform(_with_system_name(detail), pad=True)


def build_milestone_detail(
    spark: SparkSession, source: Source, facts: DataFrame
) -> DataFrame:
    """Build the site detail rows for the milestones in `facts`, without reading visit reports."""
    lookups = SiteLookups(spark, source, measure=["persons", "site_master"])
    detail = _join_site_descriptions(facts.filter("feed = 'EVENT'"), lookups)
    return SITE_DETAIL.conform(_with_system_name(detail), pad=True)


def list_open_reports(
    spark: SparkSession, source: Source, processed_date: date
) -> DataFrame:
    """Return the open reports in one load's site detail. Spark prunes the name lookups, which cannot affect them."""
    lookups = SiteLookups(spark, source, measure=[])
    return _count_detail_rows(read_load(spark, source, processed_date), lookups).drop(
        "detail_rows"
    )


def count_open_report_rows(
    spark: SparkSession, source: Source, processed_date: date
) -> DataFrame:
    """Return the open reports in one load's site detail, each with its row count in `detail_rows`."""
    lookups = SiteLookups(spark, source, measure=["persons", "site_master"])
    return _count_detail_rows(read_load(spark, source, processed_date), lookups)


def _count_detail_rows(facts: DataFrame, lookups: SiteLookups) -> DataFrame:
    """Count each open report's detail rows as facts * open versions * site descriptions, without building them."""
    open_versions = lookups.report_versions().filter(IS_OPEN_REPORT)
    version_counts = open_versions.groupBy(*VISIT, "visit_end_date").agg(
        F.count("*").alias("versions")
    )
    visits = _normalize_facts(facts.filter("feed = 'VISIT'"))
    fact_counts = (
        skew_aware_join(
            visits, version_counts.select(*VISIT).distinct(), VISIT, "left_semi"
        )
        .distinct()
        .groupBy(*VISIT, "event_type", "numbering")
        .agg(F.count("*").alias("facts"))
    )
    sites = (
        lookups.site_descriptions()
        .groupBy(*NUMBERED_SITE_KEYS)
        .agg(F.count("*").alias("descriptions"))
    )
    return skew_aware_join(
        skew_aware_join(fact_counts, version_counts, VISIT), sites, NUMBERED_SITE_KEYS
    ).selectExpr(
        *map(
            SITE_DETAIL.stored_form,
            ("project_id", "event_type", "visit_id", "visit_end_date"),
        ),
        "facts * versions * descriptions AS detail_rows",
    )


def build_replica(facts: DataFrame, site_master: DataFrame) -> DataFrame:
    """Build the replica rows for the milestones in `facts`, keeping duplicates and rows with no matching site."""
    milestones = (
        facts.filter("feed = 'EVENT'")
        .drop("visit_id")
        .withColumnRenamed("data_source", "data_source_disp")
    )
    sites = select_conformed_sites(site_master)
    enriched = skew_aware_left_join(
        milestones,
        sites,
        SITE_KEYS,
        right_is_skewed=bool(find_hot_keys(sites, SITE_KEYS)),
    )
    replica = _with_system_name(enriched).withColumn(
        "hrow_id", F.concat_ws(".", "event_type", *SITE_KEYS, "country_id")
    )
    return SITE_DETAIL_REPLICA.conform(replica, pad=True)


def select_conformed_sites(site_master: DataFrame) -> DataFrame:
    """Select the conformed site list using the site detail column names."""
    return site_master.select(
        "project_code",
        "int_site_id",
        "site_number",
        "pi_int_id",
        format_last_first("pi_first_name", "pi_last_name"),
        clean_site_name("facility_name"),
    ).toDF(*SITE_KEYS, "sponsor_ref_site_nbr", "int_pi_id", "pi_name", "site_name")


def is_from_known_system() -> Column:
    """Return whether a fact comes from a known trial management system. The result is never null."""
    return F.col("data_source").isin(*SYSTEM_NAMES).eqNullSafe(True)


def _publish_latest_load(warehouse: Warehouse) -> None:
    """Copy the latest history partition to the presentation table, unless it already holds a later load."""
    latest_partition = max(
        warehouse.last_commit(SITE_DETAIL_HISTORY).folders, default=None
    )
    published_row = (
        warehouse.read(SITE_DETAIL)
        .selectExpr("to_date(last_processed_date) AS load_date")
        .first()
    )
    if latest_partition and (
        published_row is None
        or published_row.load_date <= date.fromisoformat(latest_partition)
    ):
        warehouse.replace(
            SITE_DETAIL, warehouse.read(SITE_DETAIL_HISTORY, [latest_partition])
        )


def _normalize_facts(facts: DataFrame) -> DataFrame:
    """Normalize milestones from any system and visits from known systems to a common schema in a single scan."""
    is_visit = F.expr("feed = 'VISIT'")
    is_known_system = is_from_known_system()
    return (
        facts.filter(F.expr("feed = 'EVENT'") | (is_visit & is_known_system))
        .withColumns(
            {
                "event_type": F.when(
                    is_visit, decode("event_type", VISIT_TYPES)
                ).otherwise(F.col("event_type")),
                "visit_id": F.when(is_visit, F.col("visit_id")),
                "planned_date": F.when(is_visit, F.to_date("event_date")),
                "data_source_disp": F.col("data_source"),
                "numbering": F.when(is_known_system, F.col("data_source")).otherwise(
                    UNNUMBERED
                ),
            }
        )
        .drop("feed", "data_source")
    )


def _join_unskewed_sites(
    facts: DataFrame, lookups: SiteLookups, sites: KeyBuckets, loads: Sequence[date]
) -> DataFrame:
    """Join unskewed sites' facts to reports and descriptions. Rows stay co-located by site, so they compress well."""
    facts = _normalize_facts(sites.gather(facts))
    load_timestamps = [midnight(load_date) for load_date in loads]
    if len(load_timestamps) < 2:
        return _join_lookups(facts.distinct(), lookups, sites)
    detail = _join_lookups(
        pack_snapshots(facts, "last_processed_date", load_timestamps), lookups, sites
    )
    return unpack_snapshots(detail, "last_processed_date", load_timestamps)


def _join_lookups(
    facts: DataFrame, lookups: SiteLookups, sites: KeyBuckets
) -> DataFrame:
    """Join report versions and site descriptions, sorting the facts only once.

    `numbering` is matched with a range predicate because an extra equi-join key would force a second sort.
    """
    join_keys = ["int_site_id", "project_id"]
    descriptions = lookups.site_descriptions_in(sites).withColumnRenamed(
        "numbering", "numbered_as"
    )
    detail = join_in_parts(
        facts, lookups.report_versions_in(sites), [*join_keys, "visit_id"], "left"
    )
    detail = join_in_parts(detail, descriptions, join_keys).filter(
        "numbering BETWEEN numbered_as AND numbered_as"
    )
    return detail.drop(BUCKET_COLUMN, KEY_HASH_COLUMN, "numbered_as")


def _join_site_descriptions(facts: DataFrame, lookups: SiteLookups) -> DataFrame:
    return skew_aware_join(
        _normalize_facts(facts).distinct(),
        lookups.site_descriptions(),
        NUMBERED_SITE_KEYS,
    )


def _join_report_versions(facts: DataFrame, lookups: SiteLookups) -> DataFrame:
    """Left-join each fact to every version of its report.

    Milestones have a null visit id and never match. The salt key spreads a site's milestones across tasks.
    """
    facts = facts.selectExpr(
        "*",
        "IF(visit_id IS NULL, hash(hrow_id, event_date), hash(visit_id)) AS _spread",
    )
    versions = lookups.report_versions().selectExpr("*", "hash(visit_id) AS _spread")
    return lookups.attach(facts, versions, ["_spread", *VISIT], "visit_reports").drop(
        "_spread"
    )


def _with_system_name(facts: DataFrame) -> DataFrame:
    return facts.withColumn("data_source", decode("data_source_disp", SYSTEM_NAMES))
