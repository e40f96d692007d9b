"""Prediction of late-report risk at the end of a visit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import TRAINING_CUTOFF
from sitebeacon.functions.dates import count_weekdays_between
from sitebeacon.ingest.report_versions import REPORT_ID, read_current_reports
from sitebeacon.models.risk_model import RiskModel
from sitebeacon.plans.report_aging import VISIT_LIMIT
from sitebeacon.sources.reader import Source
from sitebeacon.sources.warehouse import Warehouse
from sitebeacon.sources.workspace import materialize

MODEL_NAME = "late_report_model"

# All features are available at prediction time, when the visit ends.
_REPORT_FEATURES = ["project_code", "visit_mode", "visit_monitoring_cra"]
_FEATURES = [*_REPORT_FEATURES, "end_weekday"]


@command
def late_report_risk(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = TRAINING_CUTOFF,
    score_through: date = date(2025, 5, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Train a late-report model on visits that ended before `cutoff`, save it, and score later visits.

    A report is late if it is incomplete or took more than ten weekdays. The result includes both the label and the
    predicted risk, so the model can be evaluated on held-out visits.
    """
    warehouse = Warehouse.fed_by(spark, source, ["visit_reports"], output_dir)
    is_on_time = (
        count_weekdays_between("visit_end_date", "mvr_completion_date") <= VISIT_LIMIT
    )
    ended_on = F.to_date("visit_end_date")
    visits = materialize(
        read_current_reports(
            spark, source, *_REPORT_FEATURES, "visit_end_date", "mvr_completion_date"
        )
        .filter(ended_on <= max(cutoff, score_through))
        .withColumn("is_late", ~is_on_time.eqNullSafe(True))
        .drop("mvr_completion_date")
    )
    RiskModel.train(
        _with_features(visits.filter(ended_on < cutoff)), _FEATURES, "is_late"
    ).save(warehouse, MODEL_NAME)
    scored = score_visits(
        warehouse, visits.filter(ended_on.between(cutoff, score_through))
    )
    return scored.select(REPORT_ID, "is_late", "risk")


def score_visits(warehouse: Warehouse, visits: DataFrame) -> DataFrame:
    """Add the late-report `risk` to rows with the visit report schema, using the model saved in `warehouse`."""
    model = RiskModel.load(warehouse, MODEL_NAME, _FEATURES)
    return model.score(_with_features(visits)).select(*visits.columns, "risk")


def _with_features(visits: DataFrame) -> DataFrame:
    return visits.withColumn("end_weekday", F.weekday("visit_end_date"))
