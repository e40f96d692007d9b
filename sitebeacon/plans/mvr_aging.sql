-- uses: open_detail_rows
WITH days AS (
    SELECT *, unnest(generate_series(visit_end_date::DATE, DATE '2025-06-30', INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT * FROM open_detail_rows)
)
SELECT project_id, event_type, visit_id, count(day) AS mvr_aging, TIMESTAMP '2025-06-30' AS last_process_date
FROM days WHERE isodow(day) <= 5
GROUP BY ALL
