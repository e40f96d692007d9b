-- uses: mvr_aging, mvrs_outstanding, mvrs_overdue
WITH backlogs AS (
    SELECT project_id, max(mvr_aging) AS oldest, 100 * mvrs_overdue / nullif(mvrs_outstanding, 0) AS share
    FROM mvrs_overdue
    JOIN mvrs_outstanding USING (project_id, event_type)
    JOIN mvr_aging USING (project_id, event_type)
    GROUP BY project_id, mvrs_overdue, mvrs_outstanding
)
SELECT project_id, CASE WHEN oldest > 19 OR share >= 25 THEN 'RED' WHEN share < 25 THEN 'AMBER' END AS kpi_rag,
       NULL::DOUBLE AS value, TIMESTAMP '2025-06-30' AS last_processed_date
FROM backlogs
