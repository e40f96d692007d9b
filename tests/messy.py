"""Generate small source tables with many nulls, duplicates, ties, boundary dates and oversized strings.

All names, codes and comments are synthetic. Values are sampled from small pools to force key collisions.
"""

import random
from datetime import date, datetime, timedelta

from sitebeacon.plans.kpi_catalog import COMMENT_FIELDS
from sitebeacon.sites.milestones import MILESTONES

PROJECTS = [
    "P1",
    "P1",
    "P2",
    "p2",
    "",
    "PROJECT-OVERLONG-A",
    "PROJECT-OVERLONG-B",
    "Ø🏥",
]
SITES = [(project, f"S{i}") for i, project in enumerate(PROJECTS * 3)]
SITES += [("P1", "S" * 31 + "a"), ("P1", "S" * 31 + "b"), ("P2", "S0"), ("P1", "")]
LOAD_DATES = [
    "2025-06-16",
    "2025-06-23",
    *["2025-06-30"] * 5,
    "2025-06-30 00:00:01",
    "2025-07-01",
]
FACILITIES = [
    "! /North",
    "North",
    "-North",
    "(old) East",
    "\tWest",
    " ",
    "🏥" * 61,
    "🏥" * 60 + "x",
    "Süd",
]
NAMES = ["Ada", "Ada ", "", "B.", "Øst", "x" * 55]
PLANS = [f"L{i}" for i in range(10)]
ATTRIBUTES = {
    "Wbs73": "Monitoring Visit Reports Aging",
    "Wbs74": "Query Aging",
    "Wbs85": "Change Order Status",
    "Wbs95": "Internal Resource Impact",
    "Wbs106": "PL Overall RAG Assessment",
    "Wbs108": None,
    "Wbs709": "Calculated Overall RAG Assessment",
    "Wbs301": "Vendor",
}
VALUES = {
    "G": "Green",
    "g": "green",
    "A": "AMBER",
    "R": "Red",
    "r": "RED",
    "G_": "Green ",
    "N": "n" * 25,
    "X": None,
}

# Boundary cases: month ends, weekends, the run date, and DST gaps and overlaps in some time zones.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1899-12-31 12:00",
        "2021-12-31 23:59:59.999999",
        "2022-01-31 23:59:59.999999",
        "2024-02-29 00:00",
        "2024-11-03 01:30",
        "2025-01-01 00:00",
        "2025-03-09 01:45",
        "2025-03-09 02:15",
        "2025-04-01 00:00",
        "2025-05-01 00:00",
        "2025-06-03 09:00",
        "2025-06-16 09:00",
        "2025-06-19 09:00",
        "2025-06-28 09:00",
        "2025-06-30 23:59:59",
        "2025-07-01 00:00",
        "2025-07-30 10:00",
    )
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=1),
]
DURATIONS = [
    timedelta(days=days)
    for days in (-30, -8, -7, -1, 0, 0, 0.25, 1, 7, 8, 14, 30, 90, 91)
]


class _MessyRowGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.visits = [(*self.one(SITES), f"V{i}") for i in range(120)]

    def one(self, pool):
        return self._random.choice(list(pool))

    def instant(self) -> datetime:
        return self.one(TIMESTAMPS) + self.one(TIME_OFFSETS)

    def day(self) -> date:
        return (self.instant() + self.one(DURATIONS)).date()

    def table(self, num_rows: int, row_factory, non_null_columns=()) -> list[dict]:
        rows = [row_factory() for _ in range(num_rows)]
        for row in rows:
            row.update(
                {
                    col: None
                    for col in row
                    if col not in non_null_columns and self._random.random() < 0.07
                }
            )
        return rows + self._random.choices(rows, k=num_rows // 5)

    def fact(self) -> dict:
        project, site, visit = self.one(self.visits)
        feed = self.one(["EVENT", "VISIT"])
        types = (
            [*MILESTONES, "SIV", "e" * 61]
            if feed == "EVENT"
            else ["SIV", "SQV", "SCV", "SMC", "SMV", "SMV", "smv"]
        )
        return {
            "hrow_id": self.one([visit, visit, f"{visit}e", "h" * 256 + visit]),
            "feed": feed,
            "project_id": project,
            "int_site_id": site,
            "country_id": self.one(["USA", "USA", "DEU", "usa", "USAX", ""]),
            "event_type": self.one(types),
            "data_source": self.one(["MC", "MC", "IC", "IC", "mc", "LEGACY"]),
            "visit_id": visit,
            "event_date": self.instant(),
            "last_processed_date": self.one(LOAD_DATES),
        }

    def report(self) -> dict:
        project, site, visit = self.one(self.visits)
        visit_end = self.instant()
        return {
            "int_site_visit_id": visit,
            "project_code": self.one([project] * 8 + ["P2"]),
            "int_site_id": site,
            "visit_mode": self.one(
                [
                    "On-site",
                    "On-site (unblinded)",
                    "On-site (urgent)",
                    "on-site",
                    "Remote",
                ]
            ),
            "visit_start_date": visit_end - self.one(DURATIONS),
            "visit_end_date": visit_end,
            "dos": self.one(
                [
                    "1",
                    " 2.5 ",
                    "1,5",
                    "1.",
                    "1000",
                    "3\n",
                    "\t1",
                    "٣",
                    "",
                    "2 days plus travel",
                ]
            ),
            "mvr_created": visit_end + self.one(DURATIONS),
            "first_draft": visit_end + self.one(DURATIONS),
            "mvr_completion_date": self.one([None, visit_end + self.one(DURATIONS)]),
            "visit_monitoring_cra": self.one(range(5)),
            "visit_approved_by_id": self.one(range(9)),
            "sys_update_date": self.one(TIMESTAMPS[-3:]),
        }

    def site_version(self) -> dict:
        project, site = self.one(SITES[2:])
        return {
            "int_site_id": site,
            "project_code": project,
            "site_id": self.one([7, 8]),
            "sponsor_ref_site_nbr": self.one(
                [
                    None,
                    "7",
                    "7",
                    "7",
                    "",
                    "n" * 64 + "1",
                    "n" * 64 + "2",
                    "\uffee",
                    "🏥",
                ]
            ),
            "int_pi_id": self.one(range(8)),
            "event_source": self.one(["MA", "IMPACT"]),
            "active_flag": self.one("YYYNy"),
            "event_date": self.one(TIMESTAMPS[3:9]),
        }

    def listed_site(self) -> dict:
        project, site = self.one(SITES)
        facilities = [
            {
                "facility_name": self.one([*FACILITIES, None]),
                "primary_flag": self.one("YYN"),
                "active_flag": self.one("YYy"),
            }
            for _ in range(self.one(range(3)))
        ]
        return {
            "int_site_id": site,
            "project_code": project,
            "site_number": self.one(["7", "n" * 65]),
            "pi_int_id": self.one(range(8)),
            "pi_first_name": self.one(NAMES),
            "pi_last_name": self.one(NAMES),
            "facility_name": self.one(FACILITIES),
            "facilities": facilities + self.one([[], [None]]),
        }

    def person(self) -> dict:
        return {
            "person_id": self.one(range(7)),
            "person_role": self.one(["CONTACT", "CONTACT", "RESOURCE"]),
            "event_source": self.one(["MA", "IMPACT"]),
            "first_name": self.one(NAMES),
            "last_name": self.one(NAMES),
        }

    def data_query(self) -> dict:
        project, site = self.one(SITES)
        return {
            "query_id": self.one(["Q1", "Q2", "Q3", None]),
            "project_id": self.one([project, f"C{self.one(range(40))}"]),
            "int_site_id": site,
            "query_age": self.one([*[-1, 0, 30] * 6, 31, 60, 61, 90, 91, 2**31 - 1]),
        }

    def contract(self) -> dict:
        return {
            "project_code": self.one(PROJECTS),
            "record_type_name": self.one(
                [*["Change Order"] * 5, "change order", "Change Order "]
            ),
            "contract_initiation_date": self.day(),
            "execution_date": self.one([None, self.day()]),
        }

    def scorecard(self) -> dict:
        return {
            "project_id": self.one([*PROJECTS, *[f"C{i}" for i in range(20)]]),
            "card": self.one(["PAYMENTS", "DATA_ENTRY"]),
            "total_score": self.one(
                [-1, 0, 3, 3.5, 4, 7, 7.5, 8, 10, 11, float("nan")]
            ),
            "project_median_tde": self.one(
                [0, 7.9, 8, 29, 29.5, 30, float("inf"), float("nan")]
            ),
        }

    def mapping(self) -> dict:
        project_codes = [*PROJECTS * 3, *[f"C{i}" for i in range(40)]]
        return {
            "child_proj_id": self.one(project_codes),
            "child_source": self.one(["PV", "PV", "PV", "pv", "FIN"]),
            "master_proj_id": self.one(project_codes),
        }

    def rating(self) -> dict:
        return {
            "structure_code": self.one([*PLANS, "L0", "L0", "unknown", "G"]),
            "alt_structure": self.one([*ATTRIBUTES, "Wbs72", "L1"]),
            "new_value": self.one([*VALUES, "unknown", "L2"]),
            "action_date": self.instant(),
        }

    def comment(self) -> dict:
        return {
            "key1": self.one(
                [*[COMMENT_FIELDS.get(code, "") for code in ATTRIBUTES], "other"]
            ),
            "key2": self.one([*PLANS, "unknown"]),
            "line_text": self.one(
                [
                    "on plan",
                    "LATE 🚩",
                    "",
                    " \t\r\n",
                    "\u00a0",
                    "🚩" * 4000 + "a",
                    "🚩" * 4000 + "b",
                ]
            ),
            "last_updated_on": self.instant(),
        }

    def codes(self) -> list[dict]:
        plan_rows = [
            {
                "structure_code": code,
                "kind": "PLAN",
                "description": self.one(["A study", "red"]),
                "short_name": self.one([*PROJECTS, None]),
                "project_code": self.one([*PROJECTS, None, None]),
            }
            for code in PLANS
        ]
        lookup_rows = [
            {"structure_code": code, "kind": kind, "description": description}
            for kind, descriptions in (("ATTRIBUTE", ATTRIBUTES), ("VALUE", VALUES))
            for code, description in descriptions.items()
        ]
        return plan_rows + lookup_rows


def generate_messy_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    generator = _MessyRowGenerator(seed)
    unvisited_site = {
        "feed": "EVENT",
        "project_id": "P1",
        "int_site_id": "never visited",
        "event_date": "2025-06-30 23:00",
        "last_processed_date": "2025-06-30",
    }
    unvisited_site_events = [
        unvisited_site | {"event_type": event}
        for event in ("Site Selected", "Site Activated")
    ]
    return {
        "site_facts": [
            *generator.table(700, generator.fact, {"feed"}),
            *unvisited_site_events,
        ],
        "visit_reports": generator.table(250, generator.report, {"int_site_visit_id"}),
        "site_history": generator.table(90, generator.site_version),
        "site_master": generator.table(35, generator.listed_site, {"int_site_id"}),
        "persons": generator.table(25, generator.person, {"person_id", "person_role"}),
        "data_queries": generator.table(400, generator.data_query),
        "project_contracts": generator.table(150, generator.contract),
        "scorecards": generator.table(120, generator.scorecard, {"card"}),
        "plan_structure": generator.codes(),
        "project_mapping": generator.table(55, generator.mapping),
        "attribute_history": generator.table(1500, generator.rating),
        "long_text": generator.table(250, generator.comment),
    }
