-- Per branch, the days with the most distinct active learners (ties kept).
WITH act AS ${activity},
daily AS (
    SELECT branch_id, lesson_date, count(DISTINCT user_id) AS active_users
    FROM act GROUP BY branch_id, lesson_date
)
SELECT d.branch_id, d.lesson_date, d.active_users
FROM daily d
WHERE d.active_users = (SELECT max(active_users) FROM daily m WHERE m.branch_id = d.branch_id)
