"""Sampling of visit reports for quality audits."""

from pyspark.sql import DataFrame, SparkSession

from sitebeacon.commands import command
from sitebeacon.ingest.report_versions import REPORT_ID, read_current_reports
from sitebeacon.operators.sampling import stratified_sample
from sitebeacon.sources.reader import Source


@command
def report_audit_sample(
    spark: SparkSession, source: Source, *, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of completed visit reports: one in `one_in` per project, and at least one."""
    completed_reports = (
        read_current_reports(spark, source, "project_code", "mvr_completion_date")
        .filter("project_code IS NOT NULL AND mvr_completion_date IS NOT NULL")
        .select(REPORT_ID, "project_code")
    )
    sample = stratified_sample(
        completed_reports,
        key=REPORT_ID,
        stratum="project_code",
        one_in=one_in,
        seed=seed,
    )
    return sample.withColumnRenamed("stratum_size", "eligible")
