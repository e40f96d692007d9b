SELECT concat_ws('.', event_type, project_id, facts.int_site_id, country_id)[:256] AS hrow_id,
       project_id[:15] AS project_id, facts.int_site_id[:31] AS int_site_id, site_number[:64] AS sponsor_ref_site_nbr,
       pi_int_id AS int_pi_id, country_id[:3] AS country_id,
       (pi_last_name || coalesce(', ' || pi_first_name, ''))[:37] AS pi_name,
       ltrim(facility_name, '!/ ')[:60] AS site_name, event_type[:60] AS event_type,
       data_source[:5] AS data_source_disp,
       MAP {'MC': 'Medidata CTMS', 'IC': 'Impact CTMS'}[data_source] AS data_source, event_date, last_processed_date,
       NULL::INT AS high, NULL::INT AS low, NULL::INT AS ceiling, NULL::INT AS value, NULL::DATE AS planned_date,
       NULL::VARCHAR AS visit_id, NULL::VARCHAR AS visit_mode, NULL::VARCHAR AS reviewer,
       NULL::TIMESTAMP AS visit_start_date, NULL::TIMESTAMP AS visit_end_date, NULL::TIMESTAMP AS sys_update_date,
       NULL::VARCHAR AS days_on_site, NULL::VARCHAR AS monitor, NULL::TIMESTAMP AS report_submission_date,
       NULL::TIMESTAMP AS report_creation_date, NULL::TIMESTAMP AS report_completion_date
FROM site_facts facts
LEFT JOIN site_master master ON master.project_code = facts.project_id AND master.int_site_id = facts.int_site_id
WHERE feed = 'EVENT' AND last_processed_date = TIMESTAMP '2025-06-30'
