-- uses: open_detail_rows
SELECT project_id, event_type, count(visit_id) AS mvrs_outstanding FROM open_detail_rows GROUP BY ALL
