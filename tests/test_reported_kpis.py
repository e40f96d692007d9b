"""Tests for the business rules of the KPI tables, using synthetic plans and comments."""

from sitebeacon.plans.computed_kpis import query_aging_kpi
from sitebeacon.plans.reported_kpis import KPI_CATEGORY_RAW, kpi_raw, project_kpi
from sitebeacon.sources.warehouse import Warehouse
from tests.support import at, collect_sorted, write_sources

LABELS = {
    "Wbs85": "Change Order Status",
    "Wbs95": "Internal Resource Impact",
    "Wbs106": "PL Overall RAG Assessment",
    "Wbs709": "Calculated Overall RAG Assessment",
    "G": "Green",
    "A": "amber",
    "R": "RED",
    "Y": "Yellow",
}
CODES = [
    {"structure_code": code, "kind": "VALUE", "description": label}
    for code, label in LABELS.items()
]


def make_plan(code, project=None, short_name=None):
    return {
        "structure_code": code,
        "kind": "PLAN",
        "project_code": project,
        "short_name": short_name,
    }


def make_project_mapping(project, master):
    return {"child_proj_id": project, "child_source": "PV", "master_proj_id": master}


def rating(code, attribute, value, when):
    return {
        "structure_code": code,
        "alt_structure": attribute,
        "new_value": value,
        "action_date": when,
    }


def comment(code, text, when):
    return {
        "key2": code,
        "key1": "pl_overall_comment",
        "line_text": text,
        "last_updated_on": when,
    }


def test_kpi_categories_and_display_columns(spark, tmp_path):
    history = [
        rating("L", "Wbs106", "R", "2025-01-01"),
        rating("L", "Wbs106", "G", "2025-02-01"),
        rating("L", "Wbs709", "Y", "2025-05-01"),
        rating("L", "Wbs95", "A", "2025-03-01"),
        rating("L", "Wbs85", "R", "2025-04-01"),
    ]
    source = write_sources(
        tmp_path / "in",
        plan_structure=[*CODES, make_plan("L", "P")],
        project_mapping=[make_project_mapping("P", "M")],
        attribute_history=history,
    )
    kpi_df = project_kpi(spark, source, output_dir=tmp_path / "out")
    assert collect_sorted(
        Warehouse(spark, tmp_path / "out").read(KPI_CATEGORY_RAW)
    ) == [
        ("P", "OVERALL", "GREEN", at("2025-05-01")),
        ("P", "OVERALL", "GREEN", at("2025-05-01")),
        ("P", "RESOURCE", "AMBER", at("2025-03-01")),
        ("P", "SCHEDULE", "AMBER", at("2025-03-01")),
    ]
    assert collect_sorted(
        kpi_df, "kpi_group", "event_type", "rag_color_num", "rag_color_char", "comments"
    ) == [
        ("BUDGET", "Change Order Status", 3, "R", None),
        ("CATEGORY", "OVERALL", 1, "G", "N/A"),
        ("CATEGORY", "RESOURCE", 2, "A", "N/A"),
        ("CATEGORY", "SCHEDULE", 2, "A", "N/A"),
        ("OVERALL", "Calculated Overall RAG Assessment", 4, "N/A", None),
        ("OVERALL", "PL Overall RAG Assessment", 1, "G", None),
        ("SCHEDULE", "Internal Resource Impact", 2, "A", None),
    ]


def test_master_mappings_fan_out_rows_and_short_names_match_no_comments(
    spark, tmp_path
):
    source = write_sources(
        tmp_path,
        plan_structure=[
            *CODES,
            make_plan("L1", "P1"),
            make_plan("L2", short_name="P2"),
            make_plan("L3", "unmapped"),
        ],
        project_mapping=[
            make_project_mapping("P1", "M"),
            make_project_mapping("P1", "M"),
            make_project_mapping("P1", None),
            make_project_mapping("P2", "M"),
        ],
        attribute_history=[
            rating(code, "Wbs106", "G", "2025-02-01")
            for code in ("L1", "L1", "L2", "L3")
        ],
        long_text=[
            comment("L1", "old", "2025-01-01"),
            comment("L1", "new", "2025-02-02"),
            comment("L2", "lost", "2025-02-02"),
        ],
    )
    assert collect_sorted(kpi_raw(spark, source), "project_code", "comments") == [
        ("P1", "new"),
        ("P1", "new"),
        ("P2", None),
    ]


def test_query_aging_distinguishes_no_aged_rows_from_aged_rows_with_null_ids(
    spark, tmp_path
):
    rows = [
        ("fresh", "Q", 30),
        ("no aged id", "Q", 1),
        ("no aged id", None, 31),
        ("no id", None, 31),
        (None, "Q", 31),
    ]
    rows += [("half", "Q", 31), ("half", "Q", None)]
    columns = ("project_id", "query_id", "query_age")
    source = write_sources(
        tmp_path, data_queries=[dict(zip(columns, row)) for row in rows]
    )
    value_by_project = dict(
        collect_sorted(query_aging_kpi(spark, source), "project_id", "value")
    )
    assert value_by_project == {
        None: None,
        "fresh": None,
        "no id": None,
        "no aged id": 0,
        "half": 50,
    }
