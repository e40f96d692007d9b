SELECT project_code, int_site_id, count(*) AS variants,
       string_agg(sponsor_ref_site_nbr, '|' ORDER BY sponsor_ref_site_nbr) AS site_numbers,
       count(sponsor_ref_site_nbr) < count(*) AS has_null
FROM (SELECT DISTINCT project_code, int_site_id, sponsor_ref_site_nbr FROM site_history)
WHERE project_code IS NOT NULL AND int_site_id IS NOT NULL
GROUP BY project_code, int_site_id
HAVING count(*) > 1
