-- uses: milestone_days
SELECT project_id, int_site_id, days[1] AS identified_on, days[2] AS selected_on, days[3] AS submitted_on,
       days[4] AS activated_on, days[5] AS first_subject_on, days[6] AS closed_on,
       (days[4] - days[2])::INT AS startup_days,
       len([step FOR step IN range(2, 7) IF days[step] < list_max(days[:step - 1])]) > 0 AS out_of_order
FROM milestone_days
