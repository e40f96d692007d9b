-- uses: milestone_days
WITH sites AS (
    SELECT project_id, date_trunc('month', days[4]) AS opened_in,
           if(days[6] BETWEEN days[4] AND DATE '2025-06-30', date_trunc('month', days[6]), NULL) AS closed_in
    FROM milestone_days WHERE days[4] <= DATE '2025-06-30'
),
months AS (
    SELECT project_id, unnest(generate_series(min(opened_in), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM sites GROUP BY project_id
)
SELECT project_id, month_start, count(*) FILTER (opened_in = month_start) AS activated,
       count(*) FILTER (closed_in = month_start) AS closed,
       count(*) FILTER (opened_in <= month_start) - count(*) FILTER (closed_in <= month_start) AS active_sites
FROM months JOIN sites USING (project_id)
GROUP BY ALL
