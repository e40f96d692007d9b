-- uses: rating_steps
SELECT structure_code, alt_structure, action_date AS turned_red_at, previous_colour
FROM rating_steps WHERE colour = 'RED' AND previous_colour IS DISTINCT FROM 'RED'
