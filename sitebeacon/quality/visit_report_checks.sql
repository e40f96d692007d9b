WITH verdicts AS (
    SELECT int_site_visit_id,
           visit_end_date < visit_start_date AS ends_before_start,
           first_draft < mvr_created AS draft_before_creation,
           mvr_completion_date < visit_end_date AS completed_before_end,
           visit_approved_by_id = visit_monitoring_cra AS self_approved,
           mvr_completion_date IS NOT NULL AND first_draft IS NULL AS completed_without_draft,
           mvr_completion_date IS NOT NULL AND visit_approved_by_id IS NULL AS completed_without_reviewer
    FROM (SELECT DISTINCT * FROM visit_reports)
)
SELECT int_site_visit_id, rule_name, count(*) AS versions
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE int_site_visit_id) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
GROUP BY ALL
