-- uses: rating_steps
SELECT alt_structure, previous_colour AS from_colour, colour AS to_colour, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY alt_structure, previous_colour) AS share,
       avg(action_date::DATE - previous_date::DATE) AS mean_days
FROM rating_steps WHERE previous_colour IS NOT NULL
GROUP BY alt_structure, previous_colour, colour
