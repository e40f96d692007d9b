-- uses: ratings, comment_fields
SELECT key2, key1, last_updated_on, arg_max(colour, action_date) AS colour, max(action_date) AS rated_at
FROM long_text
JOIN comment_fields ON comment_field = key1
LEFT JOIN ratings
       ON structure_code = key2 AND ratings.alt_structure = comment_fields.alt_structure
      AND action_date <= last_updated_on
WHERE key2 IS NOT NULL AND last_updated_on IS NOT NULL
GROUP BY ALL
