"""Fuzzy matching of site facility names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.functions.text import clean_site_name
from sitebeacon.operators.edit_distance import find_pairs_within_two_edits
from sitebeacon.sources.reader import Source, read_source


@command
def facility_name_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely misspellings: pairs of lowercased facility names with an edit distance of one or two."""
    names = (
        read_source(spark, source, "site_master")
        .select(F.lower(clean_site_name("facility_name")).alias("name"))
        .filter("name <> ''")
    )
    return find_pairs_within_two_edits(names).toDF("name_a", "name_b", "distance")
