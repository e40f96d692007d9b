-- uses: mvr_aging
SELECT project_id, event_type, count(*) AS mvrs_overdue
FROM mvr_aging WHERE mvr_aging > if(event_type = 'SMC', 7, 10)
GROUP BY ALL
