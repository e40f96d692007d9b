-- uses: appointments
SELECT visit_id, int_site_id, visits.event_date,
       arg_max(int_pi_id, appointments.event_date) FILTER (appointments.event_date <= visits.event_date) AS pi_at_visit,
       arg_max(int_pi_id, appointments.event_date) AS current_pi,
       coalesce(pi_at_visit <> current_pi, false) AS pi_changed
FROM site_facts visits LEFT JOIN appointments USING (int_site_id)
WHERE feed = 'VISIT' AND last_processed_date = TIMESTAMP '2025-06-30'
  AND visit_id IS NOT NULL AND int_site_id IS NOT NULL AND visits.event_date IS NOT NULL
GROUP BY visit_id, int_site_id, visits.event_date
