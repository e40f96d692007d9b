WITH referrers(link, parts, is_found) AS (
    SELECT 'fact_site', [project_id, int_site_id], EXISTS (
        FROM site_history target WHERE project_code = project_id AND target.int_site_id = site_facts.int_site_id
    ) FROM site_facts
    UNION ALL
    SELECT 'visit_report', [project_id, int_site_id, visit_id], EXISTS (
        FROM visit_reports target
        WHERE project_code = project_id AND target.int_site_id = site_facts.int_site_id AND int_site_visit_id = visit_id
    ) FROM site_facts WHERE feed = 'VISIT'
    UNION ALL
    SELECT 'site_contact', [int_pi_id::VARCHAR, event_source], EXISTS (
        FROM persons
        WHERE person_role = 'CONTACT' AND person_id = int_pi_id AND persons.event_source = site_history.event_source
    ) FROM site_history
    UNION ALL
    SELECT 'report_monitor', [visit_monitoring_cra::VARCHAR], EXISTS (
        FROM persons WHERE person_role = 'RESOURCE' AND person_id = visit_monitoring_cra
    ) FROM visit_reports
    UNION ALL
    SELECT 'rating_plan', [structure_code], EXISTS (
        FROM plan_structure target WHERE kind = 'PLAN' AND target.structure_code = attribute_history.structure_code
    ) FROM attribute_history
    UNION ALL
    SELECT 'comment_plan', [key2], EXISTS (FROM plan_structure WHERE kind = 'PLAN' AND structure_code = key2)
    FROM long_text
    UNION ALL
    SELECT 'rating_value', [new_value], EXISTS (FROM plan_structure target WHERE target.structure_code = new_value)
    FROM attribute_history
),
links(link) AS (
    VALUES ('fact_site'), ('visit_report'), ('site_contact'), ('report_monitor'), ('rating_plan'), ('comment_plan'),
           ('rating_value')
)
SELECT link, count(parts) AS source_rows, count(parts) FILTER (list_count(parts) < len(parts)) AS null_key_rows,
       count(parts) FILTER (list_count(parts) = len(parts) AND NOT is_found) AS orphan_rows,
       count(DISTINCT parts) FILTER (list_count(parts) = len(parts) AND NOT is_found) AS orphan_keys
FROM links LEFT JOIN referrers USING (link)
GROUP BY link
