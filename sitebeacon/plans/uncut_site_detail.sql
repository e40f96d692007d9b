-- uses: site_visit_details, site_profile
WITH facts AS (
    SELECT 'VISIT' AS feed, * FROM site_visit_details
    UNION ALL BY NAME
    SELECT * EXCLUDE (visit_id, data_source), data_source AS data_source_disp,
           MAP {'MC': 'Medidata CTMS', 'IC': 'Impact CTMS'}[data_source] AS data_source
    FROM site_facts WHERE feed = 'EVENT' AND last_processed_date = TIMESTAMP '2025-06-30'
)
SELECT facts.*, profile.int_pi_id, pi_name, ltrim(site_name, '!/ ') AS site_name,
       CASE data_source_disp WHEN 'MC' THEN sponsor_ref_site_nbr
                             WHEN 'IC' THEN coalesce(sponsor_ref_site_nbr, site_id::VARCHAR) END AS sponsor_ref_site_nbr
FROM facts
JOIN site_history history ON history.project_code = facts.project_id AND history.int_site_id = facts.int_site_id
LEFT JOIN site_profile profile ON profile.int_site_id = facts.int_site_id
