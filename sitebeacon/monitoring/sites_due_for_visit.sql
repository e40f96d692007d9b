WITH facts AS (SELECT *, event_date::DATE AS day FROM site_facts WHERE last_processed_date = TIMESTAMP '2025-06-30'),
past AS (FROM facts WHERE feed = 'EVENT' AND day <= DATE '2025-06-30'),
unplanned AS (
    SELECT project_id, int_site_id, min(day) AS activated_on
    FROM past
    ANTI JOIN (FROM past WHERE event_type = 'Site Closed') USING (project_id, int_site_id)
    ANTI JOIN (FROM facts WHERE feed = 'VISIT' AND day - DATE '2025-06-30' BETWEEN 0 AND 30)
        USING (project_id, int_site_id)
    WHERE event_type = 'Site Activated' AND project_id IS NOT NULL AND int_site_id IS NOT NULL
    GROUP BY ALL
),
visited AS (
    SELECT project_code AS project_id, int_site_id, max(visit_end_date::DATE) AS last_visit
    FROM visit_reports WHERE visit_end_date::DATE <= DATE '2025-06-30' GROUP BY ALL
)
SELECT * FROM unplanned LEFT JOIN visited USING (project_id, int_site_id)
WHERE coalesce(DATE '2025-06-30' - last_visit > 60, true)
