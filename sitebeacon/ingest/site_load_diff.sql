WITH earlier AS (SELECT * EXCLUDE (last_processed_date) FROM site_facts WHERE last_processed_date = '2025-06-23'),
later AS (SELECT * EXCLUDE (last_processed_date) FROM site_facts WHERE last_processed_date = '2025-06-30'),
changed AS (SELECT DISTINCT hrow_id FROM ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier)))
SELECT hrow_id,
       CASE WHEN old_rows IS NULL THEN 'insert' WHEN new_rows IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old_event_date, new_event_date
FROM changed
LEFT JOIN (SELECT hrow_id, count(*) old_rows, max(event_date) old_event_date FROM earlier GROUP BY ALL) USING (hrow_id)
LEFT JOIN (SELECT hrow_id, count(*) new_rows, max(event_date) new_event_date FROM later GROUP BY ALL) USING (hrow_id)
WHERE hrow_id IS NOT NULL
