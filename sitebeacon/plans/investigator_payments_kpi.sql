WITH bands(lowest, highest, kpi_rag) AS (VALUES (0, 3, 'RAW'), (4, 7, 'AMBER'), (8, 10, 'GREEN'))
SELECT project_id AS project_number, kpi_rag, total_score AS value, TIMESTAMP '2025-06-30' AS last_processed_date
FROM scorecards LEFT JOIN bands ON total_score BETWEEN lowest AND highest
WHERE card = 'PAYMENTS'
