-- uses: current_reports
WITH plans AS (
    SELECT project_id, int_site_id, visit_id, event_type, max(event_date)::DATE AS planned_on
    FROM site_facts
    WHERE feed = 'VISIT' AND last_processed_date = TIMESTAMP '2025-06-30'
      AND project_id IS NOT NULL AND int_site_id IS NOT NULL AND visit_id IS NOT NULL
    GROUP BY ALL
),
slips AS (
    SELECT project_id, event_type, visit_start_date::DATE - planned_on AS slip
    FROM plans LEFT JOIN current_reports reports
      ON int_site_visit_id = visit_id AND project_code = project_id AND reports.int_site_id = plans.int_site_id
    WHERE planned_on <= DATE '2025-06-30'
)
SELECT project_id, event_type, count(*) AS planned, count(*) FILTER (slip < -7) AS early,
       count(*) FILTER (slip BETWEEN -7 AND 7) AS in_window, count(*) FILTER (slip > 7) AS late,
       count(*) - count(slip) AS unreported, avg(slip) AS mean_slip_days
FROM slips GROUP BY ALL
