-- uses: comment_fields
WITH plans AS (SELECT structure_code, kind, coalesce(project_code, short_name) AS project_code FROM plan_structure
               WHERE kind = 'PLAN'),
dated AS (FROM attribute_history WHERE structure_code IS NOT NULL AND action_date IS NOT NULL),
mapped AS (SELECT DISTINCT child_proj_id, master_proj_id FROM project_mapping WHERE child_source = 'PV'),
kpis AS (SELECT alt_structure FROM comment_fields INTERSECT SELECT structure_code FROM plan_structure),
counted AS (
    SELECT structure_code, project_code, count(action_date) AS ratings,
           count(*) FILTER (alt_structure IN (FROM kpis)) AS kpi_ratings, max(action_date) AS last_rated,
           (SELECT count(*) FROM mapped WHERE child_proj_id = project_code) AS masters, kind
    FROM plans FULL JOIN dated USING (structure_code)
    GROUP BY structure_code, project_code, kind
)
SELECT * EXCLUDE (kind), CASE
    WHEN kind IS NULL THEN 'unknown_plan' WHEN last_rated IS NULL THEN 'never_rated'
    WHEN kpi_ratings = 0 THEN 'no_kpi_rated'
    WHEN project_code IS NULL THEN 'no_project' ELSE ['unmapped', 'reported', 'repeated'][least(masters, 2) + 1]
END AS outcome
FROM counted
