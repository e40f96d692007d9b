WITH medians AS (SELECT DISTINCT project_id, project_median_tde AS value FROM scorecards WHERE card = 'DATA_ENTRY')
SELECT project_id,
       CASE WHEN isnan(value) THEN NULL WHEN value >= 30 THEN 'RED' WHEN value BETWEEN 8 AND 29 THEN 'AMBER'
            WHEN value < 8 THEN 'GREEN' END AS kpi_rag,
       value, TIMESTAMP '2025-06-30' AS last_processed_date
FROM medians
