SELECT * FROM visit_reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY int_site_visit_id
    ORDER BY sys_update_date DESC, project_code DESC, int_site_id DESC, visit_mode DESC, visit_start_date DESC,
             visit_end_date DESC, dos DESC, mvr_created DESC, first_draft DESC, mvr_completion_date DESC,
             visit_monitoring_cra DESC, visit_approved_by_id DESC
)
