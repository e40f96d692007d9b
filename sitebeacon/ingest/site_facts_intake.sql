WITH judged AS (
    SELECT last_processed_date::DATE AS load_date, feed, CASE
        WHEN hrow_id IS NULL OR project_id IS NULL OR int_site_id IS NULL THEN 'missing_key'
        WHEN feed = 'VISIT' AND visit_id IS NULL THEN 'missing_key'
        WHEN last_processed_date IS NULL THEN 'no_load_date'
        WHEN coalesce(data_source, '') NOT IN ('MC', 'IC') THEN 'unknown_source'
        WHEN feed = 'VISIT' AND coalesce(event_type, '') NOT IN ('SQV', 'SIV', 'SMV', 'SMC', 'SCV')
            THEN 'unknown_visit_type'
        WHEN row_number() OVER (PARTITION BY site_facts) > 1 THEN 'repeat'
        ELSE 'accepted' END AS outcome
    FROM site_facts
)
SELECT load_date, feed, outcome, count(*) AS row_count FROM judged GROUP BY ALL
