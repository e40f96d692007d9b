-- uses: kpi_latest_values, comment_fields, colours
SELECT project_code, alt_structure, event_type, arg_min(colour, severity) AS best_colour,
       arg_max(colour, severity) AS worst_colour, max(event_date) AS last_rated,
       if(count(DISTINCT event_date) = 1, 'tied_ratings', 'several_plans') AS cause
FROM kpi_latest_values JOIN comment_fields USING (alt_structure) JOIN colours ON colour = upper(event_value)
GROUP BY project_code, alt_structure, event_type
HAVING count(DISTINCT colour) > 1
