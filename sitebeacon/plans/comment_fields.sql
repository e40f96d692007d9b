-- The attribute code of each reported KPI and the field that holds its comment.
SELECT * FROM (VALUES
    ('Wbs106', 'pl_overall_comment'),
    ('Wbs72', 'quality_sdv_comment'),
    ('Wbs73', 'quality_mvr_comment'),
    ('Wbs74', 'quality_query_commen'),
    ('Wbs80', 'quality_time_comment'),
    ('Wbs81', 'quality_tmf_comment'),
    ('Wbs82', 'quality_risk_comment'),
    ('Wbs107', 'quality_issue_comm'),
    ('Wbs108', 'vendor_comment'),
    ('Wbs84', 'budget_scope_comment'),
    ('Wbs85', 'budget_co_comment'),
    ('Wbs86', 'budget_gpplan_commen'),
    ('Wbs88', 'budget_invest_commen'),
    ('Wbs92', 'sched_patient_commen'),
    ('Wbs93', 'sched_sites_comment'),
    ('Wbs109', 'country_reg_sub_comm'),
    ('Wbs95', 'resource_int_comment'),
    ('Wbs709', NULL)
) fields(alt_structure, comment_field)
