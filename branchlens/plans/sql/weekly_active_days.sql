-- Days each learner studied in each reporting week.
WITH act AS ${activity},
w AS (
    SELECT *, lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) AS week_start
    FROM act WHERE lesson_date >= DATE '${first_week}'
)
SELECT branch_id, user_id, week_start, CAST(count(DISTINCT lesson_date) AS INTEGER) AS active_days
FROM w GROUP BY branch_id, user_id, week_start
