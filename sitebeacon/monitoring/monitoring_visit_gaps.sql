-- uses: current_reports
WITH visits AS (
    SELECT DISTINCT project_code, int_site_id, visit_start_date::DATE AS day
    FROM current_reports WHERE visit_start_date::DATE <= DATE '2025-06-30'
)
SELECT project_code, int_site_id, earlier.day AS previous_visit, min(later.day) AS next_visit,
       (next_visit - previous_visit)::INT AS gap_days
FROM visits earlier JOIN visits later USING (project_code, int_site_id)
WHERE later.day > earlier.day
GROUP BY project_code, int_site_id, earlier.day
HAVING gap_days > 90
