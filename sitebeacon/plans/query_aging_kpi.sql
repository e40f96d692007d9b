WITH totals AS (SELECT project_id, count(query_id) AS queries FROM data_queries GROUP BY ALL),
old AS (SELECT project_id, count(query_id) AS aged FROM data_queries WHERE query_age > 30 GROUP BY ALL),
shares AS (SELECT project_id, 100 * aged / nullif(queries, 0) AS value FROM totals LEFT JOIN old USING (project_id))
SELECT project_id,
       CASE WHEN value > 20 THEN 'RED' WHEN value > 10 THEN 'AMBER' WHEN value >= 0 THEN 'GREEN' END AS kpi_rag,
       value, TIMESTAMP '2025-06-30' AS last_processed_date
FROM shares
