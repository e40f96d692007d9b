-- uses: site_detail
SELECT project_id, event_type, visit_id, visit_end_date
FROM site_detail
WHERE report_completion_date IS NULL AND visit_end_date IS NOT NULL
  AND event_type IN ('PSSV', 'SIV', 'IMV', 'SMC', 'COV')
