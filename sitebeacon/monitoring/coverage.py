"""Approximate distinct counts of the sites visited by monitors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.warehouse import Table, Warehouse

MONTHLY_SITE_SKETCHES = Table(
    "monthly_site_sketches", "month_start date, report_rows bigint, sites binary"
)

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8 percent.
_HLL_PRECISION = 14


@command
def approx_sites_visited(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct sites visited in each month and in the rolling twelve months ending with it.

    Stores one bounded-size sketch per month, which `estimate_distinct_sites_visited` can merge over any range.
    Site IDs are hashed first because the sketch ignores empty strings.
    """
    warehouse = Warehouse.fed_by(spark, source, ["visit_reports"], output_dir)
    sketches = (
        read_source(spark, source, "visit_reports")
        .filter("int_site_id IS NOT NULL AND visit_start_date IS NOT NULL")
        .groupBy(F.trunc("visit_start_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("report_rows"),
            F.hll_sketch_agg(F.xxhash64("int_site_id"), _HLL_PRECISION).alias("sites"),
        )
    )
    return (
        warehouse.replace(MONTHLY_SITE_SKETCHES, sketches)
        .selectExpr("*", "explode(sequence(0, 11)) AS months_later")
        .groupBy(F.expr("add_months(month_start, months_later) AS month_start"))
        .agg(
            F.expr("max(IF(months_later = 0, report_rows, NULL)) AS report_rows"),
            F.expr(
                "max(IF(months_later = 0, hll_sketch_estimate(sites), NULL)) AS sites_month"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sites)) AS sites_12_months"),
        )
        .filter("report_rows IS NOT NULL")
    )


def estimate_distinct_sites_visited(
    warehouse: Warehouse, first_month: date, last_month: date
) -> int:
    """Estimate the number of distinct sites visited in an inclusive month range by merging the stored sketches."""
    in_range = F.col("month_start").between(first_month.replace(day=1), last_month)
    sketches = warehouse.read(MONTHLY_SITE_SKETCHES).filter(in_range)
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sites"))).first()[0]
