"""Refresh all thirteen reporting tables in one run."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import PREVIOUS_LOAD, RUN_DATE
from sitebeacon.functions.dates import midnight
from sitebeacon.plans import computed_kpis, report_aging, reported_kpis, site_detail
from sitebeacon.session import run_concurrently
from sitebeacon.sources.files import Files
from sitebeacon.sources.fixed_places import FixedPathPublisher
from sitebeacon.sources.reader import (
    Source,
    validate_source_schemas,
    read_load,
    read_loads_in_splits,
    read_source,
    source_path,
)
from sitebeacon.sources.schemas import REPORTING_SOURCES
from sitebeacon.sources.warehouse import Table, Warehouse

TABLES_BY_JOB = {
    "site_detail": site_detail.SITE_DETAIL,
    "site_detail_replica": site_detail.SITE_DETAIL_REPLICA,
    "mvr_aging": report_aging.MVR_AGING,
    "mvrs_outstanding": report_aging.MVRS_OUTSTANDING,
    "mvrs_overdue": report_aging.MVRS_OVERDUE,
    "mvr_aging_kpi": report_aging.MVR_AGING_KPI,
    "change_order_kpi": computed_kpis.CHANGE_ORDER_KPI,
    "investigator_payments_kpi": computed_kpis.PAYMENTS_KPI,
    "query_aging_kpi": computed_kpis.QUERY_AGING_KPI,
    "site_data_entry_kpi": computed_kpis.DATA_ENTRY_KPI,
    "kpi_raw": reported_kpis.KPI_RAW,
    "kpi_category_raw": reported_kpis.KPI_CATEGORY_RAW,
    "project_kpi": reported_kpis.PROJECT_KPI,
}


@command
def full_refresh(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = RUN_DATE,
    processed_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh all thirteen reporting tables from the sources and return their row counts.

    Nothing is written if a source is missing a declared column. Rerunning an interrupted refresh resumes it:
    completed tables are skipped unless the dates or any source file have changed. After a successful run, the next
    one rebuilds every table.
    """
    warehouse = Warehouse.fed_by(spark, source, REPORTING_SOURCES, output_dir)
    files = Files(spark, warehouse.root)
    log_dir = f"{warehouse.root}/_refreshes"
    run_number = (
        int((files.last_name(log_dir, "finished-") or "0").removeprefix("finished-"))
        + 1
    )
    run_id = (
        f"{run_number}/{processed_date}/{as_of}/{_fingerprint_source(spark, source)}"
    )

    def materialize(job: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = TABLES_BY_JOB[job]
        if warehouse.holds(table, run_id):
            return warehouse.read(table)
        return warehouse.replace(table, build(), label=run_id)

    _RefreshPipeline(spark, source, as_of, processed_date, materialize).run()
    files.write_text(f"{log_dir}/finished-{run_number:08d}", run_id)
    return _count_table_rows(
        {job: warehouse.read(table) for job, table in TABLES_BY_JOB.items()}
    )


@command
def reporting_publish(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = PREVIOUS_LOAD,
    second_date: date = RUN_DATE,
    first_with_value: bool = False,
    second_without_value: bool = False,
    database: str = "trial_reporting",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish two successive refreshes to fixed table names and paths that external tools can read.

    Each date serves as both the as-of and the processed date of its refresh. By default, the first refresh uses the
    legacy mvr_aging_kpi schema, without `value`, and the second uses the current schema. Returns the row count and
    column names of each catalog table after each refresh.
    """
    with FixedPathPublisher(spark, output_dir, database) as publisher:
        first_summary = publish_refresh(
            publisher,
            source,
            first_date,
            first_date,
            without_value=not first_with_value,
            next_dates=[second_date],
        )
        second_summary = publish_refresh(
            publisher,
            source,
            second_date,
            second_date,
            without_value=second_without_value,
        )
    return first_summary.union(second_summary)


def publish_refresh(
    publisher: FixedPathPublisher,
    source: Source,
    as_of: date,
    processed_date: date,
    *,
    without_value: bool = False,
    next_dates: Sequence[date] = (),
) -> DataFrame:
    """Stage and publish all thirteen tables, then return each catalog table's row count and column names.

    `next_dates` are the processed dates of upcoming refreshes from the same source. The lookups for site_detail and
    kpi_raw do not depend on the date, so these two tables are precomputed for all dates in a single pass.
    """
    spark = publisher.spark
    tables = _get_output_tables(without_value)
    validate_source_schemas(spark, source, *REPORTING_SOURCES)
    multi_date_builders = (
        {
            "site_detail": _build_site_detail_for_dates,
            "kpi_raw": _build_commented_kpis_for_dates,
        }
        if next_dates
        else {}
    )

    def materialize(job: str, build: Callable[[], DataFrame]) -> DataFrame:
        if job in multi_date_builders:
            df = multi_date_builders[job](
                spark, source, sorted({processed_date, *next_dates})
            )
            publisher.prepare(tables[job], df, "to_date(last_processed_date)")
        staged = publisher.stage_prepared(tables[job], processed_date)
        return publisher.stage(tables[job], build()) if staged is None else staged

    _RefreshPipeline(spark, source, as_of, processed_date, materialize).run()
    publisher.publish()
    published = {
        job: spark.table(publisher.name(table)) for job, table in tables.items()
    }
    summary = [
        (processed_date, job, row_count, ",".join(published[job].columns))
        for job, row_count in _count_table_rows(published).collect()
    ]
    return spark.createDataFrame(
        summary,
        "processed_date date, job string, row_count bigint, column_names string",
    )


class _RefreshPipeline:
    """Run a refresh as four concurrent branches. No branch reads the output of another.

    `materialize` takes a job name and a function that builds its DataFrame, and returns the stored result.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        as_of: date,
        processed_date: date,
        materialize: Callable,
    ):
        self.spark = spark
        self.source = source
        self.as_of = as_of
        self.processed_date = processed_date
        self._store = materialize

    def run(self) -> None:
        run_concurrently(
            self.spark,
            [
                self._report_aging,
                self._reported_kpis,
                self._computed_kpis,
                self._replica,
            ],
        )

    def _report_aging(self) -> None:
        detail = self._table(
            "site_detail",
            _build_site_detail_for_dates,
            self.spark,
            self.source,
            [self.processed_date],
        )
        reports = report_aging.extract_open_reports(detail)
        aging = self._table(
            "mvr_aging",
            report_aging.age_open_reports,
            reports,
            self.as_of,
            self.processed_date,
        )
        outstanding = self._table(
            "mvrs_outstanding", report_aging.count_outstanding, reports
        )
        self._table("mvrs_overdue", report_aging.count_overdue, aging)
        self._table(
            "mvr_aging_kpi",
            report_aging.rate_report_aging,
            aging,
            outstanding,
            self.processed_date,
        )

    def _reported_kpis(self) -> None:
        kpis = self._table(
            "kpi_raw",
            reported_kpis.build_commented_kpis,
            self.spark,
            self.source,
            self.processed_date,
        )
        categories = self._table("kpi_category_raw", reported_kpis.roll_up, kpis)
        self._table(
            "project_kpi", reported_kpis.present, kpis, categories, self.processed_date
        )

    def _computed_kpis(self) -> None:
        contracts, scorecards, data_queries = map(
            self._source, ("project_contracts", "scorecards", "data_queries")
        )
        self._table(
            "change_order_kpi",
            computed_kpis.rate_change_orders,
            contracts,
            self.as_of,
            self.processed_date,
        )
        self._table(
            "investigator_payments_kpi",
            computed_kpis.rate_payments,
            scorecards,
            self.processed_date,
        )
        self._table(
            "query_aging_kpi",
            computed_kpis.rate_query_aging,
            data_queries,
            self.processed_date,
        )
        self._table(
            "site_data_entry_kpi",
            computed_kpis.rate_data_entry,
            scorecards,
            self.processed_date,
        )

    def _replica(self) -> None:
        facts = read_load(self.spark, self.source, self.processed_date)
        self._table(
            "site_detail_replica",
            site_detail.build_replica,
            facts,
            self._source("site_master"),
        )

    def _source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source, name)

    def _table(self, job: str, build: Callable[..., DataFrame], *inputs) -> DataFrame:
        return self._store(job, partial(build, *inputs))


def _build_site_detail_for_dates(
    spark: SparkSession, source: Source, processed_dates: Sequence[date]
) -> DataFrame:
    facts = read_loads_in_splits(spark, source, processed_dates)
    return site_detail.build_site_detail(spark, source, facts, processed_dates)


def _build_commented_kpis_for_dates(
    spark: SparkSession, source: Source, processed_dates: Sequence[date]
) -> DataFrame:
    exploded_dates = F.explode(F.array(*map(midnight, processed_dates)))
    return reported_kpis.build_commented_kpis(spark, source).withColumn(
        "last_processed_date", exploded_dates
    )


def _get_output_tables(without_value: bool) -> dict[str, Table]:
    return TABLES_BY_JOB | (
        {"mvr_aging_kpi": report_aging.MVR_AGING_KPI_WITHOUT_VALUE}
        if without_value
        else {}
    )


def _count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.selectExpr(f"'{job}' AS job", "count(*) AS row_count")
        for job, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def _fingerprint_source(spark: SparkSession, source: str) -> int:
    """Hash the path, size and modification time of every source file without reading its contents."""
    paths = [source_path(source, name) for name in REPORTING_SOURCES]
    source_files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return source_files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
