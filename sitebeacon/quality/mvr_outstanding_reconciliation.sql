-- uses: open_detail_rows, current_reports
WITH shown AS (SELECT project_id, visit_id, count(*) AS lines FROM open_detail_rows GROUP BY ALL),
unfinished AS (
    SELECT DISTINCT project_code[:15] AS project_id, int_site_visit_id[:64] AS visit_id, true AS is_open
    FROM current_reports WHERE project_code IS NOT NULL AND visit_end_date IS NOT NULL AND mvr_completion_date IS NULL
)
SELECT project_id, coalesce(sum(lines), 0)::BIGINT AS published, published - count(lines) AS repeated_rows,
       count(*) - count(is_open) AS no_longer_open, count(*) - count(lines) AS not_shown, count(is_open) AS really_open
FROM shown FULL JOIN unfinished USING (project_id, visit_id)
GROUP BY project_id
