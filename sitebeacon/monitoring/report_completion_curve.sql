-- uses: current_reports
WITH cases AS (
    SELECT visit_mode, coalesce(mvr_completion_date::DATE <= DATE '2025-06-30', false) AS is_completed,
           (if(is_completed, mvr_completion_date::DATE, DATE '2025-06-30') - visit_end_date::DATE)::INT AS duration_days
    FROM current_reports
    WHERE visit_end_date::DATE <= DATE '2025-06-30' AND coalesce(mvr_completion_date >= visit_end_date, true)
),
steps AS (
    SELECT *, (
        SELECT count(*) FROM cases
        WHERE cases.visit_mode IS NOT DISTINCT FROM done.visit_mode AND cases.duration_days >= done.duration_days
    ) AS at_risk
    FROM (SELECT visit_mode, duration_days, count(*) AS completed FROM cases WHERE is_completed GROUP BY ALL) done
)
SELECT visit_mode, duration_days, at_risk, completed,
       product(1 - completed / at_risk) OVER (PARTITION BY visit_mode ORDER BY duration_days) AS still_open
FROM steps
