SELECT CASE grouping(project_id, int_site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'project' ELSE 'total' END AS grain,
       project_id, int_site_id, count(*) AS queries, count(*) FILTER (query_age <= 30) AS up_to_30,
       count(*) FILTER (query_age > 30 AND query_age <= 60) AS from_31_to_60,
       count(*) FILTER (query_age > 60 AND query_age <= 90) AS from_61_to_90,
       count(*) FILTER (query_age > 90) AS over_90, count(*) - count(query_age) AS unknown_age
FROM data_queries WHERE query_id IS NOT NULL
GROUP BY ROLLUP (project_id, int_site_id)
