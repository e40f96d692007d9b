-- uses: project_codes, project_links
WITH RECURSIVE walks(code, top_master, hops) AS (
    SELECT code, code, 0 FROM project_codes WHERE code NOT IN (SELECT child FROM project_links)
    UNION
    SELECT child, top_master, hops + 1 FROM walks JOIN project_links ON master = code
    WHERE hops < (SELECT count(*) FROM project_links)
)
SELECT code AS project_id, top_master, min(hops) AS hops FROM project_codes LEFT JOIN walks USING (code) GROUP BY ALL
