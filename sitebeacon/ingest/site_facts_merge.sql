SELECT * EXCLUDE (last_processed_date), min(last_processed_date::DATE) OVER (PARTITION BY hrow_id) AS first_seen,
       last_processed_date::DATE AS last_seen, last_processed_date <> TIMESTAMP '2025-06-30' AS is_deleted
FROM site_facts
WHERE hrow_id IS NOT NULL AND last_processed_date IN ('2025-06-16', '2025-06-23', '2025-06-30')
QUALIFY 1 = row_number() OVER (
    PARTITION BY hrow_id
    ORDER BY last_processed_date DESC, feed DESC, project_id DESC, int_site_id DESC, country_id DESC,
             event_type DESC, data_source DESC, visit_id DESC, event_date DESC
)
