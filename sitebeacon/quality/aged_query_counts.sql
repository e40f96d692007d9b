-- uses: query_aging_kpi
SELECT kpi.project_id, count(query_id) AS queries, count(query_id) FILTER (query_age > 30) AS aged,
       count(*) - count(query_id) AS rows_without_id,
       CASE WHEN kpi_rag IS NOT NULL THEN NULL WHEN kpi.project_id IS NULL THEN 'no_project'
            WHEN queries = 0 THEN 'no_query_ids' ELSE 'nothing_aged' END AS unrated_because
FROM query_aging_kpi kpi JOIN data_queries ON kpi.project_id IS NOT DISTINCT FROM data_queries.project_id
GROUP BY kpi.project_id, kpi_rag
