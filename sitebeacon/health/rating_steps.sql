-- uses: ratings
SELECT *, lag(colour) OVER kpi AS previous_colour, lag(action_date) OVER kpi AS previous_date
FROM ratings
WINDOW kpi AS (PARTITION BY structure_code, alt_structure ORDER BY action_date)
