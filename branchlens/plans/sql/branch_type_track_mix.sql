-- Per branch type, reporting week and track: learners active in the track,
-- learners active in the branch type, and the share.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
a AS (
    SELECT act.user_id, act.lesson_date, act.track, bt.branch_type AS branch_type_name
    FROM act JOIN branch b ON b.id = act.branch_id JOIN branch_types bt ON bt.id = b.branch_type
),
groups AS (SELECT DISTINCT branch_type_name, track FROM a WHERE track IS NOT NULL),
counts AS (
    SELECT g.branch_type_name, w.week_start, g.track,
           (SELECT count(DISTINCT user_id) FROM a
             WHERE a.branch_type_name IS NOT DISTINCT FROM g.branch_type_name AND a.track = g.track
               AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6) AS active_users,
           (SELECT count(DISTINCT user_id) FROM a
             WHERE a.branch_type_name IS NOT DISTINCT FROM g.branch_type_name
               AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6) AS type_active_users
    FROM groups g CROSS JOIN weeks w
)
SELECT branch_type_name, week_start, track, active_users, type_active_users,
       CASE WHEN type_active_users > 0 THEN active_users / type_active_users END AS share
FROM counts
