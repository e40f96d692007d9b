-- uses: ratings
WITH in_force AS (
    FROM (
        SELECT *, last_day(unnest(generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))) AS month_end
        FROM ratings
    )
    WHERE action_date::DATE <= month_end
    QUALIFY action_date = max(action_date) OVER (PARTITION BY structure_code, alt_structure, month_end)
)
SELECT structure_code, month_end, count(*) FILTER (colour = 'GREEN') AS green_kpis,
       count(*) FILTER (colour = 'AMBER') AS amber_kpis, count(*) FILTER (colour = 'RED') AS red_kpis,
       arg_max(colour, severity) AS worst_colour
FROM in_force GROUP BY ALL
