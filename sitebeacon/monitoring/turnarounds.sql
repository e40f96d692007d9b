-- uses: current_reports
SELECT project_code, visit_end_date, mvr_completion_date::DATE AS completed_on, len([
    day FOR day IN generate_series(visit_end_date::DATE, mvr_completion_date::DATE, INTERVAL 1 DAY) IF isodow(day) <= 5
])::INT AS weekdays
FROM current_reports
WHERE project_code IS NOT NULL AND mvr_completion_date >= visit_end_date
