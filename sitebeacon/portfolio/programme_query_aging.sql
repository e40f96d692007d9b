-- uses: project_links
WITH RECURSIVE beneath(master_proj_id, member) AS (
    SELECT master, master FROM project_links
    UNION
    SELECT master_proj_id, child FROM beneath JOIN project_links ON master = member
)
SELECT master_proj_id, count(DISTINCT member) AS members, count(query_id) AS queries,
       count(query_id) FILTER (query_age > 30) AS aged, 100 * aged / nullif(queries, 0) AS aged_percent,
       CASE WHEN aged_percent > 20 THEN 'RED' WHEN aged_percent > 10 THEN 'AMBER' WHEN queries > 0 THEN 'GREEN' END
           AS kpi_rag
FROM beneath LEFT JOIN data_queries ON project_id = member
GROUP BY master_proj_id
