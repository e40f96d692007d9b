-- uses: current_reports
SELECT project_code, count(*) AS reports, count(visit_end_date) FILTER (mvr_completion_date IS NULL) AS open_reports,
       min(visit_end_date) FILTER (mvr_completion_date IS NULL) AS oldest_open_end
FROM current_reports GROUP BY ALL
