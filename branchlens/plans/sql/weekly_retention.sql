-- Learners active in a week and again the next week, per branch, for every
-- reporting week but the last.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
uw AS (
    SELECT DISTINCT branch_id, user_id, lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) AS week_start
    FROM act WHERE lesson_date >= DATE '${first_week}'
),
branches AS (SELECT DISTINCT branch_id FROM act),
grid AS (
    SELECT b.branch_id, w.week_start FROM branches b CROSS JOIN weeks w
    WHERE w.week_start < list_extract(${weeks}, len(${weeks}))
)
SELECT g.branch_id, g.week_start,
       count(u.user_id) AS active_users,
       count(n.user_id) AS retained_users,
       CASE WHEN count(u.user_id) > 0 THEN count(n.user_id) / count(u.user_id) END AS retention_rate
FROM grid g
LEFT JOIN uw u ON u.branch_id = g.branch_id AND u.week_start = g.week_start
LEFT JOIN uw n ON n.branch_id = u.branch_id AND n.user_id = u.user_id AND n.week_start = u.week_start + 7
GROUP BY g.branch_id, g.week_start
