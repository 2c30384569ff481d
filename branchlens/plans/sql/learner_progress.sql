-- One row per branch, learner and track of complete learners.
WITH act AS ${activity},
w AS (
    SELECT *, CASE WHEN lesson_date >= DATE '${first_week}'
                   THEN lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) END AS week_start
    FROM act
    WHERE track IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND email IS NOT NULL AND date_joined IS NOT NULL
),
cells AS (
    SELECT branch_id, user_id, track, week_start, max(lesson_no) AS m
    FROM w GROUP BY branch_id, user_id, track, week_start
),
per AS (
    SELECT branch_id, user_id, track, CAST(count(*) AS INTEGER) AS attendance,
           CAST(max(m) AS INTEGER) AS max_lesson
    FROM cells GROUP BY branch_id, user_id, track
),
shown AS (
    SELECT unnest(${shown_weeks}) AS week_start, generate_subscripts(${shown_weeks}, 1) AS ord
),
grid AS (
    SELECT p.branch_id, p.user_id, p.track,
           list(CAST(c.m AS INTEGER) ORDER BY s.ord) AS weekly_max
    FROM per p CROSS JOIN shown s
    LEFT JOIN cells c ON c.branch_id = p.branch_id AND c.user_id = p.user_id
                     AND c.track = p.track AND c.week_start = s.week_start
    GROUP BY p.branch_id, p.user_id, p.track
),
people AS (
    SELECT DISTINCT user_id, first_name, last_name, email, date_joined, role_name FROM w
)
SELECT p.branch_id,
       CAST(row_number() OVER (PARTITION BY p.branch_id ORDER BY p.user_id, p.track) - 1 AS INTEGER)
           AS row_index,
       p.user_id,
       ${title_first_name} || ' ' || ${title_last_name} AS full_name,
       CASE WHEN list_contains(${staff_roles}, pe.role_name) THEN 'Yes' ELSE 'No' END AS staff,
       pe.email,
       strftime(pe.date_joined, '%b %y') AS joined,
       p.track, p.attendance, p.max_lesson,
       coalesce(g.weekly_max, CAST([] AS INTEGER[])) AS weekly_max
FROM per p
JOIN people pe ON pe.user_id = p.user_id
LEFT JOIN grid g ON g.branch_id = p.branch_id AND g.user_id = p.user_id AND g.track = p.track
