-- uses: kpi_latest_values, colours
SELECT master_proj_id, alt_structure, arg_max(colour, severity) AS worst_colour,
       count(DISTINCT project_code) AS projects, count(DISTINCT project_code) FILTER (colour = 'RED') AS red_projects,
       max(event_date) AS last_rated
FROM kpi_latest_values JOIN colours ON colour = upper(event_value)
WHERE master_proj_id IS NOT NULL
GROUP BY ALL
