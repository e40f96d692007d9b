"""Models are evaluated on held-out rows, and the labels of those rows must not leak into the predictions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitebeacon.models.backlog_forecast import mvr_backlog_forecast
from sitebeacon.models.comment_colours import comment_colour_model
from sitebeacon.models.late_reports import late_report_risk, score_visits
from sitebeacon.models.next_red import kpi_next_red_risk
from sitebeacon.models.risk_model import RiskModel
from sitebeacon.models.site_activation import site_activation_forecast
from sitebeacon.models.site_segments import site_risk_segments
from sitebeacon.monitoring.backlog import mvr_backlog_history
from sitebeacon.plain_sql import load_statement
from sitebeacon.sources.reader import read_source
from sitebeacon.sources.schemas import SOURCE_SCHEMAS
from sitebeacon.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    create_df,
    collect_sorted,
    write_sources,
)

# SQL for the rows each model is expected to score, with every column except the prediction.
CASES = {
    late_report_risk: f"""
        SELECT int_site_visit_id, coalesce(10 < len([
            day FOR day IN generate_series(visit_end_date::DATE, mvr_completion_date::DATE, INTERVAL 1 DAY)
            IF isodow(day) <= 5
        ]), true)
        FROM ({load_statement("current_reports")}) WHERE visit_end_date::DATE BETWEEN '2025-01-01' AND '2025-05-31'
    """,
    kpi_next_red_risk: f"""
        SELECT structure_code, alt_structure, arg_max(colour, action_date) FILTER (action_date < '2025-01-01'),
               arg_min(colour = 'RED', action_date) FILTER (action_date >= '2025-01-01')
        FROM ({load_statement("ratings")}) GROUP BY ALL HAVING min(action_date) < '2025-01-01'
    """,
    site_activation_forecast: f"""
        SELECT project_id, int_site_id, if(days[4] >= days[2], days[4] - days[2], NULL)
        FROM ({load_statement("milestone_days")}) WHERE days[2] >= '2024-07-01'
    """,
    comment_colour_model: f"""
        SELECT DISTINCT key2, key1, last_updated_on, colour
        FROM ({load_statement("comment_colour_as_of")}) JOIN long_text USING (key2, key1, last_updated_on)
        WHERE colour IS NOT NULL AND line_text IS NOT NULL AND last_updated_on >= '2025-01-01'
    """,
    site_risk_segments: """
        SELECT * FROM (SELECT int_site_id, count(query_age), avg((query_age > 30)::INT) FROM data_queries GROUP BY ALL)
        JOIN (SELECT int_site_id, avg(mvr_completion_date::DATE - visit_end_date::DATE) FROM visit_reports GROUP BY ALL)
        USING (int_site_id) WHERE COLUMNS(*) IS NOT NULL
    """,
}


def get_validated_predictions(spark, job, source, **options) -> pd.DataFrame:
    """Run the job, assert that it scores exactly the expected rows, and return the predictions."""
    predictions_df = job(spark, source, **options)
    rows = predictions_df.collect()
    assert_same_rows(
        [row[:-1] for row in rows], connect_duckdb(source).sql(CASES[job]).fetchall()
    )
    assert rows and all(pd.notna(row[-1]) for row in rows)
    return pd.DataFrame(rows, columns=predictions_df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def override_source_columns(spark, source, table, **expressions):
    """Return all source tables, with the given columns of `table` replaced by SQL expressions."""
    tables = {name: read_source(spark, source, name) for name in SOURCE_SCHEMAS}
    return tables | {
        table: tables[table].withColumns(
            {name: F.expr(sql) for name, sql in expressions.items()}
        )
    }


@pytest.mark.parametrize("job", CASES)
def test_models_score_every_messy_row(spark, messy_tables, job):
    get_validated_predictions(spark, job, messy_tables)


def test_late_report_risk(spark, small_tables, tmp_path):
    predictions = get_validated_predictions(
        spark, late_report_risk, small_tables, output_dir=tmp_path
    )
    assert predictions.risk.between(0, 1).all()
    assert compute_roc_auc(predictions.is_late, predictions.risk) >= 0.75
    assert predictions.risk.mean() == pytest.approx(
        predictions.is_late.mean(), abs=0.03
    )

    unseen_visit_df = spark.sql("""
        SELECT 'new' AS project_code, string(NULL) AS visit_mode, -1L AS visit_monitoring_cra,
               TIMESTAMP_NTZ'2026-01-05' AS visit_end_date
        """)
    assert (
        0 < score_visits(Warehouse(spark, tmp_path), unseen_visit_df).first().risk < 1
    )
    with pytest.raises(LookupError):
        score_visits(Warehouse(spark), unseen_visit_df)


def test_late_report_risk_has_no_label_leakage(spark, tiny_tables):
    mask_expr = "IF(visit_end_date >= '2025-01-01', NULL, mvr_completion_date)"
    masked_df = late_report_risk(
        spark,
        override_source_columns(
            spark, tiny_tables, "visit_reports", mvr_completion_date=mask_expr
        ),
    )
    assert collect_sorted(masked_df.drop("is_late")) == collect_sorted(
        late_report_risk(spark, tiny_tables).drop("is_late")
    )


def test_model_trained_on_single_class_predicts_constant_risk(spark):
    train_df = create_df(
        spark,
        [("a", False), ("b", False), (None, False)],
        "kind string, failed boolean",
    )
    assert (
        collect_sorted(
            RiskModel.train(train_df, ["kind"], "failed").score(train_df), "risk"
        )
        == [(0.2,)] * 3
    )


def test_next_red_risk(spark, small_tables):
    predictions = get_validated_predictions(spark, kpi_next_red_risk, small_tables)
    labelled = predictions.dropna()
    assert predictions.risk.between(0, 1).all()
    assert compute_roc_auc(labelled.next_is_red, labelled.risk) >= 0.75

    mask_expr = "IF(action_date >= '2025-01-01', NULL, new_value)"
    masked_df = kpi_next_red_risk(
        spark,
        override_source_columns(
            spark, small_tables, "attribute_history", new_value=mask_expr
        ),
    )
    assert_same_rows(
        masked_df.drop("next_is_red").collect(),
        predictions.drop(columns="next_is_red").itertuples(index=False),
    )


def test_site_activation_forecast(spark, small_tables):
    sites = get_validated_predictions(spark, site_activation_forecast, small_tables)
    milestones = connect_duckdb(small_tables).sql(load_statement("milestone_days"))
    training_set = milestones.filter("days[2] < '2024-07-01' AND days[4] >= days[2]")
    ((median,),) = training_set.aggregate("median(days[4] - days[2])").fetchall()
    assert (sites.predicted_days >= 0).all()
    assert (sites.actual_days - sites.predicted_days).abs().mean() <= 0.85 * (
        sites.actual_days - median
    ).abs().mean()


def test_comment_colours(spark, small_tables):
    comments = get_validated_predictions(spark, comment_colour_model, small_tables)
    baseline_accuracy = comments.colour.value_counts(normalize=True).max()
    assert (
        comments.colour == comments.predicted_colour
    ).mean() >= baseline_accuracy + 0.15


def test_comment_colours_with_class_missing_from_training_data(spark, tmp_path):
    # Synthetic comments.
    text_by_colour = {"Amber": "slipping slightly", "Red": "badly blocked"}
    source = write_sources(
        tmp_path,
        plan_structure=[
            {"structure_code": colour, "kind": "VALUE", "description": colour}
            for colour in text_by_colour
        ],
        attribute_history=[
            {
                "structure_code": colour,
                "alt_structure": "Wbs108",
                "new_value": colour,
                "action_date": "2024-01-01",
            }
            for colour in text_by_colour
        ],
        long_text=[
            {
                "key1": "vendor_comment",
                "key2": colour,
                "line_text": "so " * 3000 + text,
                "last_updated_on": updated_on,
            }
            for colour, text in text_by_colour.items()
            for updated_on in ("2024-06-01", "2025-06-01")
        ],
    )
    assert collect_sorted(
        comment_colour_model(spark, source), "colour", "predicted_colour"
    ) == [("AMBER",) * 2, ("RED",) * 2]


def test_site_segments(spark, small_tables):
    sites = get_validated_predictions(spark, site_risk_segments, small_tables)
    features = np.column_stack(
        [np.log(sites.queries), sites.aged_share, sites.mean_report_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(sites.segment).mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == sites.segment).mean() >= 0.95
    assert (
        squared_distances[sites.index, sites.segment].sum() <= 0.6 * (features**2).sum()
    )


def test_single_site_is_assigned_to_first_segment(spark, tmp_path):
    report = {
        "int_site_visit_id": "V",
        "int_site_id": "S",
        "visit_end_date": "2025-01-01",
        "mvr_completion_date": "2025-01-03",
    }
    source = write_sources(
        tmp_path,
        data_queries=[{"int_site_id": "S", "query_age": 31}],
        visit_reports=[report],
    )
    assert collect_sorted(site_risk_segments(spark, source)) == [("S", 1, 1.0, 2.0, 0)]


def test_backlog_forecast_beats_naive_baseline(spark, small_tables):
    start = day("2025-03-31")
    forecast = mvr_backlog_forecast(spark, small_tables, as_of=start).toPandas()
    history = mvr_backlog_history(
        spark, small_tables, first_day=start, last_day=day("2025-05-26")
    ).toPandas()
    actual = history[history.as_of > start].rename(columns={"as_of": "forecast_date"})
    comparison = forecast.merge(actual, how="outer").fillna(0)
    baseline = comparison.project_code.map(
        history[history.as_of == start].set_index("project_code").open_reports
    ).fillna(0)
    error = comparison.expected_open - comparison.open_reports
    baseline_error = baseline - comparison.open_reports
    assert (error**2).mean() < 0.7 * (baseline_error**2).mean()
    assert comparison.expected_open.sum() == pytest.approx(
        comparison.open_reports.sum(), rel=0.15
    )
    assert comparison.expected_overdue.sum() == pytest.approx(
        comparison.over_10_days.sum(), rel=0.15
    )


def test_backlog_forecast_reconciles_and_ignores_future_completions(
    spark, messy_tables
):
    start = day("2025-06-02")
    total_order_expr = "TIMESTAMP_NTZ'2020-01-01' + hash(*) * INTERVAL 1 MICROSECOND"
    mask_expr = (
        f"IF(to_date(mvr_completion_date) > '{start}', NULL, mvr_completion_date)"
    )
    unmasked_tables = override_source_columns(
        spark, messy_tables, "visit_reports", sys_update_date=total_order_expr
    )
    masked_tables = override_source_columns(
        spark, unmasked_tables, "visit_reports", mvr_completion_date=mask_expr
    )
    forecast_rows = collect_sorted(
        mvr_backlog_forecast(spark, unmasked_tables, as_of=start)
    )
    assert forecast_rows and forecast_rows == collect_sorted(
        mvr_backlog_forecast(spark, masked_tables, as_of=start)
    )
    for (
        _,
        _,
        expected_open,
        expected_overdue,
        from_backlog,
        from_planned_visits,
    ) in forecast_rows:
        assert (
            0
            <= expected_overdue
            <= expected_open
            == pytest.approx(from_backlog + from_planned_visits, abs=0.002)
        )
