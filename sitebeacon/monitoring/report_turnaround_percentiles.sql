-- uses: turnarounds
SELECT project_code, date_trunc('quarter', visit_end_date)::DATE AS quarter_start, count(*) AS reports,
       quantile_cont(weekdays, 0.5) AS median_days, quantile_cont(weekdays, 0.9) AS p90_days, max(weekdays) AS max_days
FROM turnarounds GROUP BY ALL
