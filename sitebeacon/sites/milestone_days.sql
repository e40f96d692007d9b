SELECT project_id, int_site_id, min(country_id) AS country_id, [
    min(event_date::DATE) FILTER (event_type = 'Site Identified'),
    min(event_date::DATE) FILTER (event_type = 'Site Selected'),
    min(event_date::DATE) FILTER (event_type = 'Regulatory Submitted'),
    min(event_date::DATE) FILTER (event_type = 'Site Activated'),
    min(event_date::DATE) FILTER (event_type = 'First Subject Enrolled'),
    min(event_date::DATE) FILTER (event_type = 'Site Closed')
] AS days
FROM site_facts
WHERE feed = 'EVENT' AND last_processed_date = TIMESTAMP '2025-06-30'
  AND project_id IS NOT NULL AND int_site_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY project_id, int_site_id
