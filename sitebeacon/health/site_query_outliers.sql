WITH sites AS (
    SELECT project_id, int_site_id, count(*) AS queries, count(*) FILTER (query_age > 30) AS aged
    FROM data_queries WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, sum(queries) OVER project AS all_queries, sum(aged) OVER project AS all_aged
    FROM sites WINDOW project AS (PARTITION BY project_id)
)
SELECT project_id, int_site_id, queries, aged,
       (aged * all_queries - queries * all_aged) / nullif(sqrt(queries * all_aged * (all_queries - all_aged)), 0)
           AS z_score,
       coalesce(z_score > 3, false) AS is_outlier
FROM compared
