-- Per learner and track: first and last active reporting week, the highest
-- lesson in each, weeks active and lessons gained per week between them.
WITH act AS ${activity},
wk AS (
    SELECT branch_id, user_id, track,
           lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) AS week_start,
           max(lesson_no) AS top
    FROM act
    WHERE track IS NOT NULL AND lesson_date >= DATE '${first_week}'
    GROUP BY ALL
),
ends AS (
    SELECT branch_id, user_id, track, min(week_start) AS first_week, max(week_start) AS last_week,
           count(*) AS active_weeks
    FROM wk GROUP BY ALL
)
SELECT e.branch_id, e.user_id, e.track, e.first_week, e.last_week,
       CAST(e.active_weeks AS INTEGER) AS active_weeks,
       CAST(f.top AS INTEGER) AS first_lesson, CAST(l.top AS INTEGER) AS last_lesson,
       CAST((e.last_week - e.first_week) / 7 AS INTEGER) AS weeks_between,
       CASE WHEN e.last_week > e.first_week
            THEN (l.top - f.top) / ((e.last_week - e.first_week) / 7) END AS lessons_per_week
FROM ends e
JOIN wk f ON f.branch_id = e.branch_id AND f.user_id = e.user_id AND f.track = e.track
         AND f.week_start = e.first_week
JOIN wk l ON l.branch_id = e.branch_id AND l.user_id = e.user_id AND l.track = e.track
         AND l.week_start = e.last_week
