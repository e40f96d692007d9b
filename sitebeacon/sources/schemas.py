"""Source table schemas, with columns in declared order."""

# The twelve source tables used to build the reporting tables.
REPORTING_SOURCES: dict[str, dict[str, str]] = {
    # Site milestones (feed 'EVENT') and planned visits (feed 'VISIT'), resent with every load.
    "site_facts": {
        "hrow_id": "string",
        "feed": "string",
        "project_id": "string",
        "int_site_id": "string",
        "country_id": "string",
        "event_type": "string",
        "data_source": "string",
        "visit_id": "string",
        "event_date": "timestamp_ntz",
        "last_processed_date": "timestamp_ntz",
    },
    # Version history of visits and their monitoring visit reports.
    "visit_reports": {
        "int_site_visit_id": "string",
        "project_code": "string",
        "int_site_id": "string",
        "visit_mode": "string",
        "visit_start_date": "timestamp_ntz",
        "visit_end_date": "timestamp_ntz",
        "dos": "string",
        "mvr_created": "timestamp_ntz",
        "first_draft": "timestamp_ntz",
        "mvr_completion_date": "timestamp_ntz",
        "visit_monitoring_cra": "bigint",
        "visit_approved_by_id": "bigint",
        "sys_update_date": "timestamp_ntz",
    },
    # Version history of site records.
    "site_history": {
        "int_site_id": "string",
        "project_code": "string",
        "site_id": "bigint",
        "sponsor_ref_site_nbr": "string",
        "int_pi_id": "bigint",
        "event_source": "string",
        "active_flag": "string",
        "event_date": "timestamp_ntz",
    },
    # The conformed site list, with each site's facility links.
    "site_master": {
        "int_site_id": "string",
        "project_code": "string",
        "site_number": "string",
        "pi_int_id": "bigint",
        "pi_first_name": "string",
        "pi_last_name": "string",
        "facility_name": "string",
        "facilities": "array<struct<facility_name:string,primary_flag:string,active_flag:string>>",
    },
    # Investigators (role 'CONTACT') and staff (role 'RESOURCE'). IDs overlap between the two roles.
    "persons": {
        "person_id": "bigint",
        "person_role": "string",
        "event_source": "string",
        "first_name": "string",
        "last_name": "string",
    },
    # Open queries raised with sites about their trial data.
    "data_queries": {
        "query_id": "string",
        "project_id": "string",
        "int_site_id": "string",
        "query_age": "int",
    },
    # Agreements and change orders. A null execution date means the contract is unsigned.
    "project_contracts": {
        "project_code": "string",
        "record_type_name": "string",
        "contract_initiation_date": "date",
        "execution_date": "date",
    },
    # Payment scores (card 'PAYMENTS') and data entry times (card 'DATA_ENTRY') from upstream systems.
    "scorecards": {
        "project_id": "string",
        "card": "string",
        "int_site_id": "string",
        "total_score": "double",
        "project_median_tde": "double",
    },
    # The planning system's unique codes for plans, KPI attributes and allowed attribute values.
    "plan_structure": {
        "structure_code": "string",
        "kind": "string",
        "description": "string",
        "short_name": "string",
        "project_code": "string",
    },
    # Maps project codes and aliases to their master project.
    "project_mapping": {
        "child_proj_id": "string",
        "child_source": "string",
        "master_proj_id": "string",
    },
    # History of manager-assigned values per plan (structure_code) and KPI (alt_structure).
    "attribute_history": {
        "structure_code": "string",
        "alt_structure": "string",
        "new_value": "string",
        "action_date": "timestamp_ntz",
    },
    # Version history of manager comments per field (key1) and plan (key2).
    "long_text": {
        "key1": "string",
        "key2": "string",
        "line_text": "string",
        "last_updated_on": "timestamp_ntz",
    },
}

SOURCE_SCHEMAS = REPORTING_SOURCES | {
    # Investigator registrations by sites, using either an existing contact ID or a new one.
    "contact_registrations": {
        "person_id": "bigint",
        "event_source": "string",
        "first_name": "string",
        "last_name": "string",
        "int_site_id": "string",
        "registered_on": "timestamp_ntz",
    },
}


def source_ddl(table_name: str) -> str:
    """Return the schema of a source table as a Spark DDL string."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in SOURCE_SCHEMAS[table_name].items()
    )
