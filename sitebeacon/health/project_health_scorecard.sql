-- uses: computed_statuses
SELECT project_id,
       any_value(colour) FILTER (event_type = 'Monitoring Visit Reports Aging') AS mvr_rag,
       any_value(colour) FILTER (event_type = 'Change Order Status') AS change_order_rag,
       any_value(colour) FILTER (event_type = 'Investigator Payments') AS payments_rag,
       any_value(colour) FILTER (event_type = 'Query Aging') AS query_rag,
       any_value(colour) FILTER (event_type = 'Site Data Entry') AS data_entry_rag,
       arg_max(colour, severity) AS overall_rag, (count(*) FILTER (colour = 'RED'))::INT AS red_kpis
FROM computed_statuses GROUP BY ALL
