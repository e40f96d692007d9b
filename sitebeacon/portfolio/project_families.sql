-- uses: project_codes, project_links
WITH RECURSIVE both_ways AS (SELECT child, master FROM project_links UNION SELECT master, child FROM project_links),
relatives(code, relative) AS (
    SELECT code, code FROM project_codes
    UNION
    SELECT child, relative FROM relatives JOIN both_ways ON master = code WHERE relative < child
)
SELECT code AS project_id, min(relative) AS family_id, count(*) OVER (PARTITION BY min(relative)) AS family_size
FROM relatives GROUP BY code
