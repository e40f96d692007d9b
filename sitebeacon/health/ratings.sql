-- uses: colours
SELECT history.structure_code, alt_structure, action_date, arg_max(colour, severity) AS colour,
       max(severity) AS severity
FROM attribute_history history
JOIN plan_structure choice ON choice.structure_code = new_value
JOIN colours ON colour = upper(description)
WHERE history.structure_code IS NOT NULL AND alt_structure IS NOT NULL AND action_date IS NOT NULL
GROUP BY ALL
