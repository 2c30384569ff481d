-- Highest lesson and active days per learner, track and week bucket.
WITH act AS ${activity},
w AS (
    SELECT *, CASE WHEN lesson_date >= DATE '${first_week}'
                   THEN lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) END AS week_start
    FROM act WHERE track IS NOT NULL
)
SELECT branch_id, user_id, track, week_start,
       CAST(max(lesson_no) AS INTEGER) AS max_lesson, count(*) AS days
FROM w GROUP BY branch_id, user_id, track, week_start
