WITH pauses AS (
    SELECT structure_code, action_date,
           action_date - lag(action_date) OVER (PARTITION BY structure_code ORDER BY action_date) AS pause
    FROM (SELECT DISTINCT * FROM attribute_history WHERE structure_code IS NOT NULL AND action_date IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY structure_code ORDER BY action_date) AS sitting
    FROM pauses
)
SELECT structure_code, min(action_date) AS session_start, max(action_date) AS session_end, count(*) AS changes
FROM numbered GROUP BY structure_code, sitting
