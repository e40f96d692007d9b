SELECT date_trunc('week', event_date)::DATE AS week_start, country_id, event_type, count(DISTINCT hrow_id) AS milestones
FROM site_facts WHERE feed = 'EVENT' AND hrow_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
