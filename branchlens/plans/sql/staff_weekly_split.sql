-- Active staff and participants per branch and week.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
a AS (SELECT *, coalesce(list_contains(${staff_roles}, role_name), false) AS is_staff FROM act),
branches AS (SELECT DISTINCT branch_id FROM act)
SELECT b.branch_id, w.week_start,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.branch_id = b.branch_id AND a.is_staff
          AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6) AS staff_users,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.branch_id = b.branch_id AND NOT a.is_staff
          AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6) AS participant_users
FROM branches b CROSS JOIN weeks w
