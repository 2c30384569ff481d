-- The reporting week of each activity row; NULL on lead-in days.
WITH act AS ${activity},
w AS (
    SELECT user_id, lesson_date,
           CASE WHEN lesson_date >= DATE '${first_week}'
                THEN lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) END AS week_start
    FROM act
)
SELECT user_id, lesson_date, week_start,
       strftime(week_start, '%d/%m/%Y') || '-' || strftime(week_start + 6, '%d/%m/%Y') AS week_label
FROM w
