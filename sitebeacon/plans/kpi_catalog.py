"""Catalog of the KPIs that managers report in the planning system."""

# Maps each reported KPI's attribute code to its comment field. The calculated overall KPI has no comment field.
COMMENT_FIELDS = {
    "Wbs106": "pl_overall_comment",
    "Wbs72": "quality_sdv_comment",
    "Wbs73": "quality_mvr_comment",
    "Wbs74": "quality_query_commen",
    "Wbs80": "quality_time_comment",
    "Wbs81": "quality_tmf_comment",
    "Wbs82": "quality_risk_comment",
    "Wbs107": "quality_issue_comm",
    "Wbs108": "vendor_comment",
    "Wbs84": "budget_scope_comment",
    "Wbs85": "budget_co_comment",
    "Wbs86": "budget_gpplan_commen",
    "Wbs88": "budget_invest_commen",
    "Wbs92": "sched_patient_commen",
    "Wbs93": "sched_sites_comment",
    "Wbs109": "country_reg_sub_comm",
    "Wbs95": "resource_int_comment",
}
CALCULATED_OVERALL = "Wbs709"

# KPI names by group. A KPI in two groups counts towards both and is listed under the first.
KPI_GROUPS = {
    "SCHEDULE": (
        "Country Regulatory Submission",
        "Subject Enrollment Tracking",
        "Site Activation Tracking",
        "Internal Resource Impact",
    ),
    "OVERALL": (
        "Calculated Overall RAG Assessment",
        "PL Overall RAG Assessment",
    ),
    "QUALITY": (
        "Monitoring Visit Reports Aging",
        "Query Aging",
        "Site Data Entry",
        "Service Delivery Risk",
        "Trial Master File (TMF) Completeness",
        "Quality Issue",
        "Vendor",
        "Source Data Verification & Monitoring",
    ),
    "BUDGET": (
        "Initial Agreement Status",
        "Change Order Status",
        "Gross Profit Percentage To Date",
        "Investigator Payments",
    ),
    "RESOURCE": ("Internal Resource Impact",),
}

# Rows per project in the category table. Downstream consumers expect no BUDGET row and two OVERALL rows.
CATEGORY_ROWS = ("SCHEDULE", "OVERALL", "OVERALL", "QUALITY", "RESOURCE")
