-- uses: current_reports
WITH aged AS (
    SELECT *, len([
        day FOR day IN generate_series(visit_end_date::DATE, DATE '2025-06-30', INTERVAL 1 DAY) IF isodow(day) <= 5
    ])::INT AS age, EXISTS (
        FROM site_facts
        WHERE feed = 'VISIT' AND event_type = 'SMC' AND last_processed_date = TIMESTAMP '2025-06-30'
          AND visit_id = int_site_visit_id
    ) AS is_contact
    FROM current_reports WHERE project_code IS NOT NULL AND mvr_completion_date IS NULL
)
SELECT project_code,
       row_number() OVER (PARTITION BY project_code ORDER BY days_over DESC, int_site_visit_id)::INT AS priority,
       int_site_visit_id, visit_monitoring_cra, age, days_over
FROM (SELECT *, age - if(is_contact, 7, 10) AS days_over FROM aged)
WHERE days_over > 0
QUALIFY priority <= 10
