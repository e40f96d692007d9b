SELECT DISTINCT hrow_id, project_id, facts.int_site_id, event_type, event_date, site_number AS sponsor_ref_site_nbr,
       pi_int_id AS int_pi_id, ltrim(facility_name, '!/ ') AS site_name
FROM site_facts facts
LEFT JOIN site_master master ON master.project_code = facts.project_id AND master.int_site_id = facts.int_site_id
WHERE feed = 'EVENT'
