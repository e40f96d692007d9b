WITH plans AS (
    SELECT visit_id, last_processed_date, max(event_date)::DATE AS planned_on
    FROM site_facts
    WHERE feed = 'VISIT' AND visit_id IS NOT NULL AND event_date IS NOT NULL AND last_processed_date IS NOT NULL
    GROUP BY ALL
),
series AS (SELECT visit_id, list(planned_on ORDER BY last_processed_date) AS days FROM plans GROUP BY ALL)
SELECT visit_id, len([step FOR step IN range(1, len(days)) IF days[step] <> days[step + 1]]) AS moves,
       days[1] AS first_planned, days[-1] AS last_planned, (days[-1] - days[1])::INT AS net_days
FROM series WHERE moves > 0
