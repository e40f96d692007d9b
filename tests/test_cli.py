import pytest

from sitebeacon.cli import build_parser, main
from sitebeacon.jobs import JOBS
from sitebeacon.plans.computed_kpis import CHANGE_ORDER_KPI
from sitebeacon.sources.warehouse import Warehouse
from tests.support import at, day, collect_sorted, write_sources


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_match_job_signature():
    parse_args = build_parser().parse_args
    args = parse_args(
        [
            "site_detail_backfill",
            "--source",
            "in",
            "--processed-dates",
            "2025-01-06",
            "2025-01-13",
        ]
    )
    assert args.processed_dates == [day("2025-01-06"), day("2025-01-13")]
    assert parse_args(
        ["mvr_aging_kpi", "--source", "in", "--without-value"]
    ).without_value
    with pytest.raises(SystemExit):
        parse_args(["mvr_aging", "--source", "in", "--as-of", "30 June"])


def test_job_uses_date_arguments(spark, tmp_path):
    change_order = {
        "project_code": "P",
        "record_type_name": "Change Order",
        "contract_initiation_date": "2025-01-01",
    }
    source = write_sources(tmp_path / "in", project_contracts=[change_order])
    out_dir = tmp_path / "out"
    save_dir = tmp_path / "saved"
    date_args = ["--as-of", "2025-03-02", "--processed-date", "2025-03-01"]
    main(
        [
            "change_order_kpi",
            "--source",
            source,
            *date_args,
            "--output-dir",
            str(out_dir),
            "--save-to",
            str(save_dir),
        ]
    )
    expected = [("P", "AMBER", 60, at("2025-03-01"))]
    assert collect_sorted(Warehouse(spark, out_dir).read(CHANGE_ORDER_KPI)) == expected
    assert collect_sorted(spark.read.parquet(str(save_dir))) == expected
