"""Deduplicate and upsert visit reports to keep the latest version of each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitebeacon.commands import command
from sitebeacon.operators.latest import get_max_row_per_key
from sitebeacon.sources.keyed_table import KeyedTable
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.schemas import SOURCE_SCHEMAS, source_ddl
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.streaming.runtime import DEFAULT_BATCHES, read_stream, run_stream

REPORT_ID = "int_site_visit_id"
CURRENT_REPORTS = Table("visit_reports_current", source_ddl("visit_reports"))

_SAVED_AT = "sys_update_date"
_VERSION_ORDER_COLUMNS = [
    _SAVED_AT,
    *[
        name
        for name in SOURCE_SCHEMAS["visit_reports"]
        if name not in (REPORT_ID, _SAVED_AT)
    ],
]


@command
def visit_report_upsert(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert visit report files in micro-batches into a table holding the latest version of each report.

    Subsequent runs with the same output directory process only new files.
    """
    warehouse = Warehouse.fed_by(spark, source, ["visit_reports"], output_dir)
    current = KeyedTable(warehouse, CURRENT_REPORTS, [REPORT_ID])
    report_stream = read_stream(warehouse, source, "visit_reports", batches)
    run_stream(
        warehouse, CURRENT_REPORTS, report_stream, partial(upsert_reports, current)
    )
    return current.read()


def upsert_reports(current: KeyedTable, delivery: DataFrame, label: str) -> DataFrame:
    """Upsert a batch of report versions into the current reports table and return the changes.

    An existing row is only replaced by a higher-ranked version, so late, duplicate or replayed batches are safe.
    """
    return current.merge(
        delivery,
        lambda existing, incoming: get_latest_versions(existing.unionByName(incoming)),
        label,
    )


def get_latest_versions(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the id and `columns` (all by default) of the latest version of each report.

    Ties are broken by the highest values of the remaining columns, in schema order. Columns after the last requested
    one cannot affect the result, so they are pruned from the scan and the shuffle.
    """
    output_cols = columns or _VERSION_ORDER_COLUMNS
    order_cols = _VERSION_ORDER_COLUMNS[
        : 1 + max(map(_VERSION_ORDER_COLUMNS.index, output_cols))
    ]
    return get_max_row_per_key(reports, [REPORT_ID], order_cols).selectExpr(
        REPORT_ID, *output_cols
    )


def read_current_reports(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Read the source's visit reports and deduplicate them with `get_latest_versions`."""
    return get_latest_versions(read_source(spark, source, "visit_reports"), *columns)
