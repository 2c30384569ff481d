-- Learners active in the range but in none of its last ${k} weeks.
WITH act AS ${activity},
w AS (
    SELECT branch_id, user_id, lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) AS week_start
    FROM act WHERE lesson_date >= DATE '${first_week}'
)
SELECT branch_id, user_id, max(week_start) AS last_active_week,
       CAST(count(DISTINCT week_start) AS INTEGER) AS weeks_active
FROM w GROUP BY branch_id, user_id
HAVING ${k} >= len(${weeks}) OR max(week_start) < list_extract(${weeks}, len(${weeks}) - ${k} + 1)
