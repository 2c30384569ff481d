-- Final distinct active learners per branch and Sunday week, all visits.
WITH v AS ${counted_visits}
SELECT branch_id, lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) AS week_start,
       count(DISTINCT user_id) AS active_users
FROM v GROUP BY 1, 2
