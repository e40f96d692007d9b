-- uses: turnarounds
SELECT days.project_code, days.completed_on, count(*) AS reports_90d, count(*) FILTER (weekdays <= 10) AS on_time_90d,
       on_time_90d / reports_90d AS on_time_share
FROM (SELECT DISTINCT project_code, completed_on FROM turnarounds) days
JOIN turnarounds recent
  ON recent.project_code = days.project_code AND days.completed_on - recent.completed_on BETWEEN 0 AND 89
GROUP BY days.project_code, days.completed_on
