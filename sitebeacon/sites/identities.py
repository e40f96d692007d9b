"""Entity resolution for investigator contact records.

The two trial management systems mostly agree on an investigator's id, but spell names differently and sometimes
reuse an id for different people, so neither an id nor a name is enough by itself. Each id and normalized name
(`spelling`) yields match keys (`clue`) that combine two pieces of evidence. Records that share a match key are
linked, and each connected component forms an identity. The match rules are:

- the same id, surname (allowing for a typo) and initial; if the first name is missing, the initial is inferred
  from other records with that id and surname, provided it is unambiguous;
- the same id and full first name, for a changed surname;
- the same id, source system and first name (even an initial or a missing name), also for a changed surname;
- the same full name at the same site or facility, for someone registered under two ids.

Site registrations add two rules, since a site has few investigators and often re-registers them:

- the same site, surname (allowing for a typo) and first name; an initial matches a full first name unless
  several first names with that site and surname share it;
- the same site and full first name, for a changed surname.
"""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.text import clean_site_name, format_last_first
from sitebeacon.operators.graph import connected_components
from sitebeacon.operators.latest import get_max_row_per_key
from sitebeacon.operators.parts import BUCKET_COLUMN, KeyBuckets, get_bucket_keys
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.schemas import SOURCE_SCHEMAS
from sitebeacon.sources.workspace import discard, materialize

# In shorter surnames, a one-letter difference is more likely a different name than a typo.
_MIN_FUZZY_SURNAME_LENGTH = 5

# A record yields about one match key per letter of its surname. This estimate is only used to size tasks.
_MATCH_KEYS_PER_RECORD = 10

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)

_RECORD_COLUMNS = ["event_source", "person_id", "first_name", "last_name"]


@command
def investigator_identity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each distinct contact record to an investigator identity.

    `identity_id` is the same for all records of one investigator, `identity_records` counts them, and
    `canonical_name` is their most complete name, preferring one that appears in the conformed site list.
    `id_is_reused` flags ids assigned to more than one investigator.
    """
    site_master = read_source(spark, source, "site_master")
    records = materialize(_with_normalized_names(_read_contacts(spark, source)))
    assignments = skew_aware_join(
        records, _read_site_assignments(spark, source), ["person_id", "event_source"]
    )
    resolved = _resolve_identity_ids(
        records,
        _build_id_links(records).union(
            _links(_build_workplace_match_keys(assignments, site_master))
        ),
    )

    id_reuse_flags = resolved.groupBy("person_id").agg(
        F.expr("min(identity_id) <> max(identity_id) AS id_is_reused")
    )
    with_canonical_names = skew_aware_join(
        resolved, _build_canonical_identities(resolved, site_master), ["identity_id"]
    )
    return skew_aware_join(with_canonical_names, id_reuse_flags, ["person_id"]).select(
        *_RECORD_COLUMNS,
        "identity_id",
        "canonical_name",
        "identity_records",
        "id_is_reused",
    )


@command
def registration_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each distinct site registration to an investigator identity and flag duplicate ids.

    `identity_id` is the same for all registrations of one person. `main_person_id` is their smallest id in the
    contact list, falling back to the id of their first registration. `status` is 'known' if the contact list has
    this person under the registered id, 'newcomer' for the first id of someone not in the list, and
    'duplicate' for any other id.
    """
    registrations = _with_normalized_names(
        read_source(spark, source, "contact_registrations").distinct()
    )
    contacts = _with_normalized_names(_read_contacts(spark, source)).withColumn(
        "is_contact", F.lit(True)
    )
    records = materialize(registrations.unionByName(contacts, allowMissingColumns=True))
    contact_records = records.filter("is_contact").drop("int_site_id")
    registration_records = records.filter("is_contact IS NULL")
    assignments = skew_aware_join(
        contact_records,
        _read_site_assignments(spark, source),
        ["person_id", "event_source"],
    ).unionByName(registration_records.filter("int_site_id IS NOT NULL"))
    assignments = materialize(
        assignments.select("int_site_id", "person_id", "given", "surname", "spelling")
    )
    workplace_links = _links(
        _build_workplace_match_keys(
            assignments, read_source(spark, source, "site_master")
        )
    )
    site_links = _link_within_blocks("int_site_id", assignments, _build_site_match_keys)
    resolved = _resolve_identity_ids(
        records, _build_id_links(records).union(workplace_links).union(site_links)
    )
    discard(assignments)
    return KeyBuckets("identity_id", resolved).apply(resolved, _classify_registrations)


def _classify_registrations(resolved: DataFrame) -> DataFrame:
    """Return the registrations with `main_person_id` and `status`, computed independently for each identity."""
    precedence = (
        "struct(is_contact IS NULL, registered_on IS NULL, registered_on, person_id)"
    )
    with_main_id = _with_group_min_max(
        resolved, precedence, per=["identity_id"]
    ).selectExpr(
        *resolved.columns,
        "lowest.person_id AS main_person_id",
        "coalesce(string(person_id), '') AS id_text",
    )
    with_contact_flag = _with_group_min_max(
        with_main_id,
        "is_contact AND person_id IS NOT NULL",
        per=["identity_id", "id_text"],
    )
    registrations = with_contact_flag.withColumnRenamed("highest", "is_known").filter(
        "is_contact IS NULL"
    )
    status = "CASE WHEN is_known THEN 'known' WHEN person_id = main_person_id THEN 'newcomer' ELSE 'duplicate' END"
    return registrations.selectExpr(
        *SOURCE_SCHEMAS["contact_registrations"],
        "identity_id",
        "main_person_id",
        f"{status} AS status",
    )


def _read_contacts(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_source(spark, source, "persons")
        .filter("person_role = 'CONTACT'")
        .select(*_RECORD_COLUMNS)
        .distinct()
    )


def _read_site_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Read the sites where each contact has been an investigator."""
    history = read_source(spark, source, "site_history")
    return (
        history.selectExpr("int_pi_id AS person_id", "event_source", "int_site_id")
        .dropna()
        .distinct()
    )


def _with_normalized_names(records: DataFrame) -> DataFrame:
    normalized = records.withColumns(
        {
            "given": _normalize_name("first_name"),
            "surname": _normalize_name("last_name"),
        }
    )
    return normalized.withColumn(
        "spelling", F.concat_ws("/", "person_id", "given", "surname")
    )


def _resolve_identity_ids(records: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each record an `identity_id` based on the connected components of `links`."""
    components = connected_components(links.distinct()).selectExpr(
        "node AS spelling", "component"
    )
    linked = skew_aware_join(records, components, ["spelling"], "left")
    return materialize(
        linked.selectExpr(
            *records.columns, "md5(coalesce(component, spelling)) AS identity_id"
        )
    )


def _normalize_name(column: str) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters. Null becomes an empty string."""
    unaccented = F.translate(F.lower(column), _ACCENTED, _UNACCENTED)
    return F.coalesce(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), F.lit(""))


def _filter_multi_value_groups(
    records: DataFrame, column: str, per: list[str]
) -> DataFrame:
    """Keep groups with more than one distinct value of `column`. Other groups have nothing to link."""
    return (
        _with_group_min_max(records, column, per)
        .filter("lowest <> highest")
        .select(*records.columns)
    )


def _with_group_min_max(df: DataFrame, value_expr: str, per: list[str]) -> DataFrame:
    """Add each group's min and max of `value_expr` as `lowest` and `highest`. Bucketed input needs no shuffle."""
    aggregates = {
        "lowest": F.expr(f"min({value_expr})"),
        "highest": F.expr(f"max({value_expr})"),
    }
    if get_bucket_keys(df):
        window = Window.partitionBy("_group_hash", *per, BUCKET_COLUMN)
        hashed = df.withColumn("_group_hash", F.hash(*per))
        return hashed.select(
            *df.columns,
            *[agg.over(window).alias(name) for name, agg in aggregates.items()],
        )
    ranges = df.groupBy(*per).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return skew_aware_join(df, ranges.hint("merge"), per)


def _explode_surname_variants(records: DataFrame) -> DataFrame:
    """Add `initial` and explode each record into one row per hashed surname `variant` for fuzzy matching.

    Surnames share a variant if deleting at most one letter from each makes them equal. Short ones get no deletions.
    """
    variants_expr = f"""
        IF(length(surname) < {_MIN_FUZZY_SURNAME_LENGTH}, array(xxhash64(surname)),
           transform(sequence(1, length(surname) + 1), position -> xxhash64(overlay(surname, '', position, 1))))
    """
    return records.selectExpr(
        "*",
        "nullif(left(given, 1), '') AS initial",
        f"explode({variants_expr}) AS variant",
    )


def _build_id_links(records: DataFrame) -> DataFrame:
    return _link_within_blocks(
        "person_id", records.filter("person_id IS NOT NULL"), _build_id_match_keys
    )


def _build_id_match_keys(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the surname and first-name match keys that include the person id."""
    records = _filter_multi_value_groups(records, "spelling", per=["person_id"])
    node_columns = [*get_bucket_keys(records), "spelling"]
    initial = "coalesce(initial, IF(lowest = highest, lowest, NULL))"
    surname_keys = _with_group_min_max(
        _explode_surname_variants(records), "initial", per=["person_id", "variant"]
    ).selectExpr(
        *node_columns,
        f"concat_ws('/', 'surname', person_id, variant, {initial}) AS clue",
    )
    first_name_key_expr = """
        stack(2, IF(length(given) > 1, concat_ws('/', 'given', person_id, given), NULL),
                 concat('record/', person_id, '/', given, '/', event_source)) AS clue
    """
    return surname_keys, records.selectExpr(*node_columns, first_name_key_expr).filter(
        "clue IS NOT NULL"
    )


def _build_workplace_match_keys(posts: DataFrame, site_master: DataFrame) -> DataFrame:
    """Build match keys from full name and facility, falling back to the site if the facility is unknown."""
    same_name_records = _filter_multi_value_groups(
        posts.filter("length(given) > 1 AND surname <> ''"),
        "person_id",
        ["given", "surname"],
    )
    facilities = site_master.groupBy("int_site_id").agg(
        F.max(F.lower(clean_site_name("facility_name"))).alias("name")
    )
    workplace = "IF(name <> '', 'facility/' || name, 'site/' || int_site_id)"
    return skew_aware_join(
        same_name_records, facilities, ["int_site_id"], "left"
    ).selectExpr(
        "spelling", f"concat_ws('/', 'workplace', given, surname, {workplace}) AS clue"
    )


def _build_site_match_keys(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the surname and first-name match keys that are only reliable among the few people at one site."""
    node_columns = [*get_bucket_keys(posts), "spelling"]
    full_first_name = "IF(length(given) > 1, given, NULL)"
    first_name = (
        f"coalesce({full_first_name}, IF(lowest = highest, lowest, NULL), initial)"
    )
    variants = _explode_surname_variants(posts.filter("given <> '' AND surname <> ''"))
    surname_keys = _with_group_min_max(
        variants, full_first_name, per=["int_site_id", "variant", "initial"]
    ).selectExpr(
        *node_columns,
        f"concat_ws('/', 'family', int_site_id, variant, {first_name}) AS clue",
    )
    first_name_key_expr = "concat_ws('/', 'at', int_site_id, given) AS clue"
    return surname_keys, posts.filter("length(given) > 1").selectExpr(
        *node_columns, first_name_key_expr
    )


def _link_within_blocks(
    blocking_key: str,
    records: DataFrame,
    clues: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Link records on the match keys built by `clues`, which only records with the same `blocking_key` can share.

    A record has many match keys and few links, so bucketing by the blocking key first avoids shuffling the match keys.
    """
    buckets = KeyBuckets(blocking_key, records, growth=_MATCH_KEYS_PER_RECORD)
    return buckets.apply(records, lambda df: DataFrame.union(*map(_links, clues(df))))


def _links(clues: DataFrame) -> DataFrame:
    """Link each node to the smallest node with the same match key, so edges grow linearly even for common keys."""
    matches = _with_group_min_max(clues, "spelling", per=["clue"]).filter(
        "lowest <> highest AND spelling <> lowest"
    )
    return matches.selectExpr("spelling", "lowest AS first_holder")


def _build_canonical_identities(
    resolved: DataFrame, site_master: DataFrame
) -> DataFrame:
    site_master_names = site_master.select(
        F.concat_ws(
            "/",
            "pi_int_id",
            _normalize_name("pi_first_name"),
            _normalize_name("pi_last_name"),
        ).alias("spelling"),
        F.lit(True).alias("is_listed"),
    ).distinct()
    candidates = skew_aware_join(
        resolved, site_master_names, ["spelling"], "left"
    ).withColumns(
        {
            "completeness": F.expr("IF(surname = '', 0, 3) + least(length(given), 2)"),
            "letters": F.expr("length(given || surname)"),
            "canonical_name": format_last_first(
                F.expr("nullif(trim(first_name), '')"), F.trim("last_name")
            ),
        }
    )
    ranking_columns = ["completeness", "is_listed", "letters", "canonical_name"]
    canonical_records = get_max_row_per_key(
        candidates,
        ["identity_id"],
        ranking_columns,
        F.count("*").alias("identity_records"),
    )
    return canonical_records.select("identity_id", "canonical_name", "identity_records")
