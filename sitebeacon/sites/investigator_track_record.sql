-- uses: site_profile
WITH posts AS (SELECT DISTINCT int_pi_id, pi_name, int_site_id FROM site_profile
               WHERE int_pi_id IS NOT NULL AND int_site_id IS NOT NULL),
reached AS (
    SELECT int_site_id, list(project_id) AS projects,
           min(event_date::DATE) FILTER (event_type = 'Site Activated') AS activated,
           activated - min(event_date::DATE) FILTER (event_type = 'Site Selected') AS startup,
           bool_or(event_type = 'First Subject Enrolled') AS enrolled
    FROM site_facts WHERE feed = 'EVENT' AND event_date IS NOT NULL AND last_processed_date = '2025-06-30'
    GROUP BY int_site_id
),
asked AS (SELECT int_site_id, count(query_id) AS queries, count(query_id) FILTER (query_age > 30) AS aged
          FROM data_queries GROUP BY int_site_id)
SELECT int_pi_id, pi_name, count(*) AS sites, len(list_distinct(flatten(list(coalesce(projects, []))))) AS projects,
       count(activated) AS activated_sites, count(activated) FILTER (enrolled) AS enrolling_sites,
       avg(startup) FILTER (startup >= 0) AS mean_startup_days,
       coalesce(sum(queries), 0)::BIGINT AS queries, coalesce(sum(aged), 0)::BIGINT AS aged_queries
FROM posts LEFT JOIN reached USING (int_site_id) LEFT JOIN asked USING (int_site_id)
GROUP BY int_pi_id, pi_name
