SELECT DISTINCT history.structure_code, alt_structure, new_value, description AS event_value, action_date
FROM attribute_history history LEFT JOIN plan_structure choice ON choice.structure_code = new_value
WHERE history.structure_code IS NOT NULL AND alt_structure IS NOT NULL
QUALIFY action_date = max(action_date) OVER (PARTITION BY history.structure_code, alt_structure)
