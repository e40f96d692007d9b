SELECT project_code, month_end, count(*) AS open_orders, max(month_end - contract_initiation_date)::INT AS oldest_days,
       CASE WHEN oldest_days > 120 THEN 'RED' WHEN oldest_days >= 60 THEN 'AMBER' ELSE 'GREEN' END AS kpi_rag
FROM (
    SELECT *, last_day(unnest(generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM project_contracts WHERE record_type_name = 'Change Order' AND project_code IS NOT NULL
)
WHERE contract_initiation_date <= month_end AND coalesce(execution_date > month_end, true)
GROUP BY project_code, month_end
