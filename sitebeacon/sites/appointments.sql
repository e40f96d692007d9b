SELECT int_site_id, event_date, max(int_pi_id) AS int_pi_id
FROM site_history
WHERE active_flag = 'Y' AND int_site_id IS NOT NULL AND event_date IS NOT NULL AND int_pi_id IS NOT NULL
GROUP BY ALL
