SELECT DISTINCT project_id, plans.int_site_id, visit_id, event_date AS planned_at, mvr_completion_date AS completed_at,
       (mvr_completion_date::DATE - event_date::DATE)::INT AS days_to_report
FROM site_facts plans
JOIN visit_reports reports
  ON int_site_visit_id = visit_id AND project_code = project_id AND reports.int_site_id = plans.int_site_id
WHERE feed = 'VISIT' AND mvr_completion_date BETWEEN event_date - INTERVAL 30 DAY AND event_date + INTERVAL 90 DAY
