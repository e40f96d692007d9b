-- uses: kpi_raw, kpi_groups, colours
WITH categories AS (
    SELECT project_code, kpi_group, arg_max(colour, severity) AS event_value,
           greatest(max(event_date), coalesce(max(comments_updated), TIMESTAMP '1900-01-01')) AS event_date
    FROM kpi_raw
    JOIN kpi_groups USING (event_type)
    LEFT JOIN colours ON colour = upper(kpi_raw.event_value)
    WHERE kpi_group <> 'BUDGET'
    GROUP BY project_code, kpi_group
    HAVING count(colour) > 0
)
SELECT * FROM categories
UNION ALL
SELECT * FROM categories WHERE kpi_group = 'OVERALL'
