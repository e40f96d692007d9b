WITH fates AS (
    SELECT project_id, feed, CASE
        WHEN last_processed_date IS DISTINCT FROM TIMESTAMP '2025-06-30' THEN 'other_load'
        WHEN feed = 'VISIT' AND coalesce(data_source, '') NOT IN ('MC', 'IC') THEN 'other_source'
        WHEN EXISTS (FROM site_history WHERE project_code = project_id AND int_site_id = facts.int_site_id) THEN 'kept'
        ELSE 'no_site' END AS fate
    FROM site_facts facts
)
SELECT project_id, feed, count(*) AS source_rows, count(*) FILTER (fate = 'other_load') AS other_load,
       count(*) FILTER (fate = 'other_source') AS other_source, count(*) FILTER (fate = 'no_site') AS no_site,
       count(*) FILTER (fate = 'kept') AS kept
FROM fates GROUP BY ALL
