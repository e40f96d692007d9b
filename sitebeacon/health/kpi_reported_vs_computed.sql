-- uses: computed_statuses, kpi_raw, colours
WITH told AS (
    SELECT project_code[:15] AS project_id, event_type, arg_max(colour, severity) AS colour, max(severity) AS severity
    FROM kpi_raw JOIN colours ON colour = upper(event_value)
    WHERE event_type IN ('Monitoring Visit Reports Aging', 'Change Order Status', 'Investigator Payments',
                         'Query Aging', 'Site Data Entry')
    GROUP BY ALL
)
SELECT project_id, event_type, told.colour AS reported, measured.colour AS computed, CASE
    WHEN told.severity = measured.severity THEN 'agrees'
    WHEN told.severity < measured.severity THEN 'reported_better'
    WHEN told.severity > measured.severity THEN 'reported_worse'
    WHEN told.severity IS NULL THEN 'not_reported' ELSE 'not_computed' END AS verdict
FROM told FULL JOIN (FROM computed_statuses WHERE colour IS NOT NULL) measured USING (project_id, event_type)
