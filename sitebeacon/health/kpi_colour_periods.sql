-- uses: rating_steps
WITH numbered AS (
    SELECT *, count(*) FILTER (colour IS DISTINCT FROM previous_colour)
              OVER (PARTITION BY structure_code, alt_structure ORDER BY action_date) AS stretch
    FROM rating_steps
),
stretches AS (
    SELECT structure_code, alt_structure, min(action_date) AS valid_from,
           lead(min(action_date)) OVER (PARTITION BY structure_code, alt_structure ORDER BY stretch) AS valid_to,
           colour, count(*) AS ratings
    FROM numbered GROUP BY structure_code, alt_structure, stretch, colour
)
SELECT *, greatest(coalesce(valid_to::DATE, DATE '2025-06-30') - valid_from::DATE, 0)::INT AS duration_days
FROM stretches
