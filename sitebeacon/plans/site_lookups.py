"""Lookups that enrich the site detail's milestones and visits: site numbers, site profiles and visit reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.text import (
    clean_site_name,
    format_full_name,
    format_last_first,
)
from sitebeacon.operators.latest import get_latest_with_ties
from sitebeacon.operators.parts import (
    BUCKET_COLUMN,
    KeyBuckets,
    join_in_parts,
    get_bucket_keys,
)
from sitebeacon.operators.skew import (
    skew_aware_join,
    skew_aware_left_join,
    find_skewed_tables,
)
from sitebeacon.sources.reader import Source, read_source

SITE_KEYS = ["project_id", "int_site_id"]
VISIT = [*SITE_KEYS, "visit_id"]
NUMBERED_SITE_KEYS = [*SITE_KEYS, "numbering"]
UNNUMBERED = "none"

_STAFF_ROLES = {"visit_monitoring_cra": "monitor", "visit_approved_by_id": "reviewer"}

# The tables on the right side of a left join, and the join keys on which they may be skewed.
_LOOKUP_KEYS = {
    "persons": ["person_id"],
    "site_master": ["int_site_id"],
    "visit_reports": ["project_code", "int_site_id", "int_site_visit_id"],
}


@command
def site_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's latest active investigator, with name and primary facility.

    Tied versions, multiple names for one id and multiple primary facilities each produce a separate row.
    """
    return SiteLookups(spark, source, measure=["persons", "site_master"]).profiles()


@command
def latest_active_investigators(spark: SparkSession, source: Source) -> DataFrame:
    """Return the investigator and date of each site's latest active version, keeping ties."""
    active_history = read_source(spark, source, "site_history").filter(
        "active_flag = 'Y'"
    )
    versions = active_history.select(
        "int_site_id", "int_pi_id", "event_source", "event_date"
    )
    return get_latest_with_ties(versions, ["int_site_id"], "event_date")


class SiteLookups:
    """Deduplicated lookup tables for one source.

    The tables named in `measure` are checked eagerly for hot keys, which determines their join strategy.
    """

    def __init__(self, spark: SparkSession, source: Source, *, measure: Sequence[str]):
        self._spark, self._source = spark, source
        keys_by_table = {
            table: self._read(table).selectExpr(*_LOOKUP_KEYS[table])
            for table in measure
        }
        self._skewed = find_skewed_tables(keys_by_table) if keys_by_table else set()

    def attach(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_keys: Sequence[str],
        *source_tables: str,
    ) -> DataFrame:
        """Left-join `df` to `lookup`, treating the lookup as skewed if any of its `source_tables` is."""
        return skew_aware_left_join(
            df,
            lookup,
            join_keys,
            right_is_skewed=not self._skewed.isdisjoint(source_tables),
        )

    def profiles(self) -> DataFrame:
        """Build the site profiles returned by `site_profile`."""
        investigator_names = (
            self._read("persons")
            .filter("person_role = 'CONTACT'")
            .select(
                "person_id",
                "event_source",
                format_last_first("first_name", "last_name"),
            )
            .toDF("int_pi_id", "event_source", "pi_name")
            .distinct()
        )
        facilities = (
            self._read("site_master")
            .selectExpr("int_site_id", "inline(facilities)")
            .filter("primary_flag = 'Y' AND active_flag = 'Y'")
            .selectExpr("int_site_id", "facility_name AS site_name")
            .distinct()
        )
        sites = latest_active_investigators(self._spark, self._source)
        sites = self.attach(
            sites, investigator_names, ["int_pi_id", "event_source"], "persons"
        )
        sites = self.attach(sites, facilities, ["int_site_id"], "site_master")
        return sites.select(
            "int_site_id", "int_pi_id", "pi_name", "site_name"
        ).distinct()

    def site_descriptions(self) -> DataFrame:
        """Return every combination of a site's numbers and profiles for each `numbering` scheme.

        'MC' uses the sponsor's site number, 'IC' falls back to its own if that is null, and other systems get null.
        """
        site_numbers = _select_site_numbers(self._read("site_history"))
        profiles = self._shown_profiles()
        return self.attach(
            site_numbers, profiles.distinct(), ["int_site_id"], "persons", "site_master"
        )

    def report_versions(self) -> DataFrame:
        """Return report versions with site detail column names, one row per pair of monitor and reviewer names."""
        return _select_report_versions(self._named_reports())

    def site_descriptions_in(self, buckets: KeyBuckets) -> DataFrame:
        """Return `site_descriptions`, partitioned by site bucket."""
        site_numbers = _select_site_numbers(buckets.gather(self._read("site_history")))
        profiles = buckets.gather(self._shown_profiles())
        return join_in_parts(site_numbers, profiles.distinct(), ["int_site_id"], "left")

    def report_versions_in(self, buckets: KeyBuckets) -> DataFrame:
        """Return `report_versions`, partitioned by site bucket.

        Staff names are replicated to each bucket that references them, so the reports are shuffled only once. If one
        person id has too many names to replicate, the reports are joined to the names before bucketing instead.
        """
        if "persons" in self._skewed:
            return _select_report_versions(buckets.gather(self._named_reports()))
        reports = buckets.light_rows(self._read("visit_reports"))
        staff_ids = reports.select(
            BUCKET_COLUMN, F.explode(F.array(*_STAFF_ROLES)).alias("person_id")
        ).distinct()
        names = buckets.send(
            skew_aware_join(staff_ids, self._staff(), ["person_id"]).select(
                BUCKET_COLUMN, "person_id", "name"
            )
        )
        reports = buckets.send(reports)
        for id_column, role in _STAFF_ROLES.items():
            reports = reports.join(
                names.toDF(BUCKET_COLUMN, id_column, role).hint("shuffle_hash"),
                [id_column, BUCKET_COLUMN],
                "left",
            )
        return _select_report_versions(reports)

    def _shown_profiles(self) -> DataFrame:
        return self.profiles().withColumn("site_name", clean_site_name("site_name"))

    def _staff(self) -> DataFrame:
        persons = self._read("persons").filter("person_role = 'RESOURCE'")
        return persons.select(
            "person_id", format_full_name("first_name", "last_name").alias("name")
        ).distinct()

    def _named_reports(self) -> DataFrame:
        reports = self._read("visit_reports")
        for id_column, role in _STAFF_ROLES.items():
            reports = self.attach(
                reports, self._staff().toDF(id_column, role), [id_column], "persons"
            )
        return reports

    def _read(self, table: str) -> DataFrame:
        return read_source(self._spark, self._source, table)


def _select_site_numbers(history: DataFrame) -> DataFrame:
    numbering_expr = f"""
        stack(
            3,
            'MC', sponsor_ref_site_nbr,
            'IC', coalesce(sponsor_ref_site_nbr, string(site_id)),
            '{UNNUMBERED}', NULL
        ) AS (numbering, sponsor_ref_site_nbr)
    """
    return history.selectExpr(
        *get_bucket_keys(history),
        "project_code AS project_id",
        "int_site_id",
        numbering_expr,
    ).distinct()


def _select_report_versions(enriched_reports: DataFrame) -> DataFrame:
    return enriched_reports.selectExpr(
        *get_bucket_keys(enriched_reports),
        "project_code AS project_id",
        "int_site_id",
        "int_site_visit_id AS visit_id",
        "visit_mode",
        "reviewer",
        "visit_start_date",
        "visit_end_date",
        "sys_update_date",
        "dos AS days_on_site",
        "monitor",
        "first_draft AS report_submission_date",
        "mvr_created AS report_creation_date",
        "mvr_completion_date AS report_completion_date",
    ).distinct()
