WITH RECURSIVE loads AS (
    SELECT last_processed_date::DATE AS load_date, feed,
           count(*) FILTER (last_processed_date::TIME = '00:00') AS load_rows, count(*) - load_rows AS stray_rows,
           row_number() OVER (PARTITION BY feed ORDER BY load_date) AS number
    FROM site_facts WHERE last_processed_date IS NOT NULL GROUP BY load_date, feed
),
standards(feed, number, full_rows) AS (
    SELECT DISTINCT feed, 1, NULL::BIGINT FROM loads
    UNION ALL
    SELECT feed, number + 1, if(load_rows > 0 AND coalesce(load_rows / full_rows, 1) >= 0.9, load_rows, full_rows)
    FROM standards JOIN loads USING (feed, number)
)
SELECT load_date, feed, load_rows, stray_rows, load_rows / full_rows AS share_of_earlier,
       load_rows > 0 AND coalesce(share_of_earlier, 1) >= 0.9 AS is_complete
FROM loads JOIN standards USING (feed, number)
