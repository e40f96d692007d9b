-- uses: current_reports
WITH visits AS (
    SELECT *, if(regexp_full_match(trim(dos, ' '), '[0-9]{1,3}(\.[0-9]+)?'), dos, NULL)::DOUBLE AS readable, (
        SELECT min(first_name || ' ' || last_name) FROM persons
        WHERE person_role = 'RESOURCE' AND person_id = visit_monitoring_cra
    ) AS monitor
    FROM current_reports WHERE visit_monitoring_cra IS NOT NULL AND visit_start_date IS NOT NULL
)
SELECT visit_monitoring_cra, date_trunc('month', visit_start_date)::DATE AS month_start, monitor, count(*) AS visits,
       count(DISTINCT int_site_id) AS sites, count(*) - count(mvr_completion_date) AS open_reports,
       coalesce(sum(readable), 0) AS days_on_site, count(*) - count(readable) AS unreadable_days
FROM visits GROUP BY ALL
