-- uses: milestone_days
WITH progress AS (
    SELECT country_id, stage, if(stage > 1, days[stage] - days[stage - 1], NULL) AS taken,
           list_count(days[:stage]) = stage AND days[:stage] = list_sort(days[:stage]) AS is_reached
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage FROM milestone_days)
)
SELECT country_id, stage, count(*) FILTER (is_reached) AS sites,
       sites / nullif(lag(sites) OVER (PARTITION BY country_id ORDER BY stage), 0) AS conversion,
       median(taken::DOUBLE) FILTER (is_reached) AS median_days
FROM progress
GROUP BY country_id, stage
