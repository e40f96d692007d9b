-- uses: project_kpi
SELECT project_code,
       any_value(event_value) FILTER (kpi_group = 'CATEGORY' AND event_type = 'OVERALL') AS overall_rag,
       any_value(event_value) FILTER (kpi_group = 'CATEGORY' AND event_type = 'SCHEDULE') AS schedule_rag,
       any_value(event_value) FILTER (kpi_group = 'CATEGORY' AND event_type = 'QUALITY') AS quality_rag,
       any_value(event_value) FILTER (kpi_group = 'CATEGORY' AND event_type = 'RESOURCE') AS resource_rag,
       arg_max(upper(event_value), rag_color_num) FILTER (kpi_group = 'BUDGET' AND rag_color_num <= 3) AS budget_rag,
       count(DISTINCT event_type) FILTER (kpi_group IS DISTINCT FROM 'CATEGORY' AND rag_color_num = 3) AS red_kpis,
       max(event_date) FILTER (kpi_group IS DISTINCT FROM 'CATEGORY') AS last_rated
FROM project_kpi GROUP BY ALL
