-- uses: current_reports
WITH waiting AS (
    SELECT project_code,
           if(first_draft IS NULL, if(mvr_created IS NULL, 'not_started', 'in_draft'), 'awaiting_approval') AS stage,
           coalesce(first_draft, mvr_created, visit_end_date)::DATE AS since,
           len([day FOR day IN generate_series(since, DATE '2025-06-30', INTERVAL 1 DAY) IF isodow(day) <= 5]) AS days
    FROM (SELECT * REPLACE (if(first_draft < '2025-07-01', first_draft, NULL) AS first_draft,
                            if(mvr_created < '2025-07-01', mvr_created, NULL) AS mvr_created) FROM current_reports)
    WHERE project_code IS NOT NULL AND visit_end_date < '2025-07-01' AND (mvr_completion_date < '2025-07-01') IS NOT TRUE
)
SELECT project_code, stage, count(*) AS reports, avg(days) AS mean_days, max(days)::INT AS max_days
FROM waiting GROUP BY ALL
