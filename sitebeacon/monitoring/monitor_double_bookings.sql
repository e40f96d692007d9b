-- uses: current_reports
WITH visits AS (FROM current_reports WHERE starts_with(visit_mode, 'On-site') AND visit_start_date < visit_end_date)
SELECT one.int_site_visit_id, visit_monitoring_cra, count(*) AS clashes, min(other.int_site_visit_id) AS first_clash
FROM visits one JOIN visits other USING (visit_monitoring_cra)
WHERE one.int_site_id <> other.int_site_id
  AND one.visit_start_date < other.visit_end_date AND other.visit_start_date < one.visit_end_date
GROUP BY ALL
