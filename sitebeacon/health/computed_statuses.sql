-- uses: mvr_aging_kpi, change_order_kpi, investigator_payments_kpi, query_aging_kpi, site_data_entry_kpi, colours
WITH statuses(project, event_type, kpi_rag) AS (
    SELECT project_id, 'Monitoring Visit Reports Aging', kpi_rag FROM mvr_aging_kpi
    UNION ALL SELECT project_id, 'Change Order Status', kpi_rag FROM change_order_kpi
    UNION ALL SELECT project_number, 'Investigator Payments', kpi_rag FROM investigator_payments_kpi
    UNION ALL SELECT project_id, 'Query Aging', kpi_rag FROM query_aging_kpi
    UNION ALL SELECT project_id, 'Site Data Entry', kpi_rag FROM site_data_entry_kpi
)
SELECT project[:15] AS project_id, event_type, arg_max(colour, severity) AS colour, max(severity) AS severity
FROM statuses LEFT JOIN colours ON colour = replace(kpi_rag, 'RAW', 'RED')
WHERE project IS NOT NULL
GROUP BY ALL
