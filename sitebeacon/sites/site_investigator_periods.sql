-- uses: appointments
WITH changes AS (
    FROM appointments
    QUALIFY int_pi_id IS DISTINCT FROM lag(int_pi_id) OVER (PARTITION BY int_site_id ORDER BY event_date)
)
SELECT int_site_id, event_date AS valid_from, lead(event_date) OVER site AS valid_to, int_pi_id,
       lead(event_date) OVER site IS NULL AS is_current
FROM changes
WINDOW site AS (PARTITION BY int_site_id ORDER BY event_date)
