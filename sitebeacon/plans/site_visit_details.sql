WITH staff AS (SELECT person_id, first_name || ' ' || last_name AS name FROM persons WHERE person_role = 'RESOURCE'),
systems(code, name) AS (VALUES ('MC', 'Medidata CTMS'), ('IC', 'Impact CTMS')),
types(code, name) AS (VALUES ('SQV', 'PSSV'), ('SIV', 'SIV'), ('SMV', 'IMV'), ('SMC', 'SMC'), ('SCV', 'COV'))
SELECT DISTINCT hrow_id, project_id, facts.int_site_id, country_id, types.name AS event_type,
       systems.code AS data_source_disp, systems.name AS data_source, event_date, last_processed_date,
       event_date::DATE AS planned_date, visit_id, visit_mode, signer.name AS reviewer, visit_start_date,
       visit_end_date, sys_update_date, dos AS days_on_site, author.name AS monitor,
       first_draft AS report_submission_date, mvr_created AS report_creation_date,
       mvr_completion_date AS report_completion_date
FROM site_facts facts
JOIN systems ON systems.code = facts.data_source
LEFT JOIN types ON types.code = facts.event_type
LEFT JOIN visit_reports reports
       ON int_site_visit_id = visit_id AND project_code = project_id AND reports.int_site_id = facts.int_site_id
LEFT JOIN staff author ON author.person_id = visit_monitoring_cra
LEFT JOIN staff signer ON signer.person_id = visit_approved_by_id
WHERE feed = 'VISIT' AND last_processed_date = TIMESTAMP '2025-06-30'
