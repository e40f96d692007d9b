-- uses: uncut_site_detail, site_detail_replica
WITH sets AS (
    SELECT feed, project_id[:15] AS project, int_site_id[:31] AS site,
           list_sort(list(DISTINCT sponsor_ref_site_nbr[:64])) AS numbers,
           list_sort(list(DISTINCT pi_name[:37])) AS investigators, list_sort(list(DISTINCT site_name[:60])) AS names
    FROM (FROM uncut_site_detail UNION ALL BY NAME SELECT *, 'replica' AS feed FROM site_detail_replica)
    GROUP BY ALL
),
flags AS (
    SELECT copy.project AS project_id, copy.site AS int_site_id,
           if(detail.feed IS NULL, NULL, copy.numbers IS DISTINCT FROM detail.numbers) AS number_differs,
           if(detail.feed IS NULL, NULL, copy.investigators IS DISTINCT FROM detail.investigators)
               AS investigator_differs,
           if(detail.feed IS NULL, NULL, copy.names IS DISTINCT FROM detail.names) AS name_differs
    FROM (FROM sets WHERE feed = 'replica') copy
    LEFT JOIN (FROM sets WHERE feed = 'EVENT') detail
           ON copy.project IS NOT DISTINCT FROM detail.project AND copy.site IS NOT DISTINCT FROM detail.site
)
SELECT project_id, int_site_id,
       CASE number_differs OR investigator_differs OR name_differs
            WHEN true THEN 'different' WHEN false THEN 'same' ELSE 'replica_only' END AS status,
       number_differs, investigator_differs, name_differs
FROM flags
