-- Distinct learners per branch and day.
WITH act AS ${activity}
SELECT branch_id, lesson_date, count(DISTINCT user_id) AS active_users
FROM act GROUP BY branch_id, lesson_date
