WITH ages AS (
    SELECT DISTINCT project_code, (DATE '2025-06-30' - contract_initiation_date)::INT AS days
    FROM project_contracts WHERE execution_date IS NULL AND record_type_name = 'Change Order'
)
SELECT project_code AS project_id,
       CASE WHEN days > 120 THEN 'RED' WHEN days BETWEEN 60 AND 120 THEN 'AMBER' ELSE 'GREEN' END AS kpi_rag,
       days AS value, TIMESTAMP '2025-06-30' AS last_processed_date
FROM ages
