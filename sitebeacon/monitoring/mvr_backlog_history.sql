-- uses: current_reports
WITH open_days AS (
    SELECT int_site_visit_id, project_code, unnest(generate_series(
        visit_end_date::DATE, least(mvr_completion_date::DATE - 1, DATE '2025-06-30'), INTERVAL 1 DAY
    ))::DATE AS as_of
    FROM current_reports WHERE project_code IS NOT NULL
),
aged AS (
    SELECT *, count(*) FILTER (isodow(as_of) <= 5) OVER (PARTITION BY int_site_visit_id ORDER BY as_of) AS age
    FROM open_days
)
SELECT project_code, as_of, count(*) AS open_reports, count(*) FILTER (age > 10) AS over_10_days,
       max(age)::INT AS max_age
FROM aged WHERE isodow(as_of) = 1 AND as_of >= DATE '2022-01-03'
GROUP BY ALL
