-- uses: comment_fields
SELECT DISTINCT project_code, comment_field, line_text AS comments, last_updated_on
FROM long_text
JOIN comment_fields ON comment_field = key1
JOIN plan_structure ON structure_code = key2
WHERE kind = 'PLAN' AND project_code IS NOT NULL
QUALIFY last_updated_on = max(last_updated_on) OVER (PARTITION BY project_code, key1)
