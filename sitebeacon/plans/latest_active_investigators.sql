SELECT DISTINCT int_site_id, int_pi_id, event_source, event_date
FROM site_history WHERE active_flag = 'Y'
QUALIFY event_date IS NOT DISTINCT FROM max(event_date) OVER (PARTITION BY int_site_id)
