-- uses: latest_active_investigators
WITH links AS (SELECT int_site_id, unnest(facilities) AS link FROM site_master)
SELECT DISTINCT int_site_id, int_pi_id, last_name || coalesce(', ' || first_name, '') AS pi_name,
       link.facility_name AS site_name
FROM latest_active_investigators latest
LEFT JOIN persons ON person_role = 'CONTACT' AND person_id = int_pi_id AND persons.event_source = latest.event_source
LEFT JOIN (FROM links WHERE link.primary_flag = 'Y' AND link.active_flag = 'Y') USING (int_site_id)
