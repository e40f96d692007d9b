-- uses: kpi_raw
WITH reds AS (
    SELECT project_code, event_type, max(event_date) AS rated_at,
           max(comments_updated) FILTER (trim(comments, ' ' || chr(9) || chr(10) || chr(13)) <> '') AS commented_at
    FROM kpi_raw WHERE upper(event_value) = 'RED' GROUP BY ALL
)
SELECT *, if(commented_at IS NULL, 'no_comment', 'stale_comment') AS reason,
       (DATE '2025-06-30' - rated_at::DATE)::INT AS days_since_rating
FROM reds WHERE coalesce(commented_at::DATE < rated_at::DATE, true)
