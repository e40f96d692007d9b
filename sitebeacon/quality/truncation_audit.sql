WITH audited(source_column, width, texts) AS (
    SELECT 'site_facts.hrow_id', 256, list(hrow_id) FROM site_facts
    UNION ALL SELECT 'site_facts.project_id', 15, list(project_id) FROM site_facts
    UNION ALL SELECT 'site_facts.int_site_id', 31, list(int_site_id) FROM site_facts
    UNION ALL SELECT 'site_facts.country_id', 3, list(country_id) FROM site_facts
    UNION ALL SELECT 'site_facts.event_type', 60, list(event_type) FROM site_facts
    UNION ALL SELECT 'site_facts.data_source', 5, list(data_source) FROM site_facts
    UNION ALL SELECT 'site_history.sponsor_ref_site_nbr', 64, list(sponsor_ref_site_nbr) FROM site_history
    UNION ALL SELECT 'site_master.facility_name', 60, list(facility_name) FROM site_master
    UNION ALL SELECT 'visit_reports.visit_mode', 10, list(visit_mode) FROM visit_reports
    UNION ALL SELECT 'visit_reports.dos', 10, list(dos) FROM visit_reports
    UNION ALL SELECT 'long_text.line_text', 4000, list(line_text) FROM long_text
),
cells AS (SELECT source_column, width, unnest(coalesce(texts, [NULL])) AS value FROM audited),
compared AS (SELECT *, count(DISTINCT value) OVER (PARTITION BY source_column, value[:width]) AS alike FROM cells)
SELECT source_column, width, max(length(value))::INT AS max_length,
       count(value) FILTER (length(value) > width) AS cut_rows,
       count(DISTINCT value) FILTER (length(value) > width) AS cut_values,
       count(DISTINCT value) FILTER (alike > 1) AS colliding_values
FROM compared
GROUP BY source_column, width
