-- uses: query_aging_kpi
SELECT project_id, kpi_rag, value FROM query_aging_kpi
