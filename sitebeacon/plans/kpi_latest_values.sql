WITH latest AS (
    SELECT * FROM attribute_history
    QUALIFY action_date = max(action_date) OVER (PARTITION BY structure_code, alt_structure)
)
SELECT DISTINCT alt_structure, child_proj_id AS project_code, master_proj_id, attribute.description AS event_type,
       choice.description AS event_value, action_date AS event_date, child_source AS data_source
FROM latest
JOIN plan_structure plans ON plans.structure_code = latest.structure_code AND plans.kind = 'PLAN'
JOIN plan_structure attribute ON attribute.structure_code = alt_structure
LEFT JOIN plan_structure choice ON choice.structure_code = new_value
JOIN project_mapping ON child_proj_id = coalesce(plans.project_code, plans.short_name)
WHERE child_source = 'PV'
