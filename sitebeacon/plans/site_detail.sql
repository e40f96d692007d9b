-- uses: uncut_site_detail
SELECT hrow_id[:256] AS hrow_id, project_id[:15] AS project_id, int_site_id[:31] AS int_site_id,
       sponsor_ref_site_nbr[:64] AS sponsor_ref_site_nbr, int_pi_id, country_id[:3] AS country_id,
       pi_name[:37] AS pi_name, site_name[:60] AS site_name, event_type[:60] AS event_type,
       data_source_disp[:5] AS data_source_disp, data_source, event_date, last_processed_date,
       NULL::INT AS high, NULL::INT AS low, NULL::INT AS ceiling, NULL::INT AS value, planned_date,
       visit_id[:64] AS visit_id, visit_mode[:10] AS visit_mode, reviewer[:50] AS reviewer, visit_start_date,
       visit_end_date, sys_update_date, days_on_site[:10] AS days_on_site, monitor[:1000] AS monitor,
       report_submission_date, report_creation_date, report_completion_date
FROM (SELECT DISTINCT * EXCLUDE (feed) FROM uncut_site_detail)
