-- Active learners per branch and day of the week (1 = Sunday) over the
-- range, with learner-days and the average learners per date.
WITH act AS ${activity},
branches AS (SELECT DISTINCT branch_id FROM act),
days AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS day_of_week),
cal AS (
    SELECT CAST(dayofweek(d) AS INTEGER) + 1 AS day_of_week, count(*) AS days_in_range
    FROM (SELECT unnest(generate_series(DATE '${range_start}', DATE '${as_of}', INTERVAL 1 DAY)) AS d)
    GROUP BY 1
),
ud AS (
    SELECT branch_id, CAST(dayofweek(lesson_date) AS INTEGER) + 1 AS day_of_week, user_id, count(*) AS days
    FROM act GROUP BY ALL
)
SELECT b.branch_id, d.day_of_week,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][d.day_of_week] AS day_name,
       count(ud.user_id) AS active_users,
       coalesce(sum(ud.days), 0) AS learner_days,
       coalesce(max(c.days_in_range), 0) AS days_in_range,
       CASE WHEN coalesce(max(c.days_in_range), 0) > 0
            THEN coalesce(sum(ud.days), 0) / max(c.days_in_range) END AS avg_daily_users
FROM branches b CROSS JOIN days d
LEFT JOIN cal c ON c.day_of_week = d.day_of_week
LEFT JOIN ud ON ud.branch_id = b.branch_id AND ud.day_of_week = d.day_of_week
GROUP BY b.branch_id, d.day_of_week
