-- uses: kpi_raw, kpi_category_raw, kpi_groups, colours
WITH lines AS (
    SELECT kpi_raw.*, kpi_group
    FROM kpi_raw LEFT JOIN (SELECT * FROM kpi_groups WHERE kpi_group <> 'RESOURCE') USING (event_type)
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (kpi_group), kpi_group AS event_type, 'CATEGORY' AS kpi_group, 'N/A' AS comments
    FROM kpi_category_raw
)
SELECT project_code, kpi_group, event_type, event_date, event_value, coalesce(severity, 4) AS rag_color_num,
       coalesce(colour[1], 'N/A') AS rag_color_char, comments, comments_updated,
       TIMESTAMP '2025-06-30' AS last_processed_date
FROM lines LEFT JOIN colours ON colour = upper(event_value)
