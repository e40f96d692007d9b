-- uses: kpi_latest_values, kpi_latest_comments, comment_fields
SELECT project_code[:50] AS project_code, event_type[:100] AS event_type, event_value[:20] AS event_value, event_date,
       comments[:4000] AS comments, last_updated_on AS comments_updated, TIMESTAMP '2025-06-30' AS last_processed_date
FROM kpi_latest_values
JOIN comment_fields USING (alt_structure)
LEFT JOIN kpi_latest_comments USING (project_code, comment_field)
