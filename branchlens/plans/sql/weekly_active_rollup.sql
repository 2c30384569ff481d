-- Weekly distinct active learners for the network, branch types and branches.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
a AS (
    SELECT act.*, bt.branch_type AS type_name
    FROM act JOIN branch b ON b.id = act.branch_id JOIN branch_types bt ON bt.id = b.branch_type
),
groups AS (
    SELECT DISTINCT 'network' AS level, '' AS group_key FROM a
    UNION ALL SELECT DISTINCT 'branch_type', type_name FROM a
    UNION ALL SELECT DISTINCT 'branch', CAST(branch_id AS VARCHAR) FROM a
)
SELECT g.level, g.group_key, w.week_start,
       (SELECT count(DISTINCT user_id) FROM a
         WHERE a.lesson_date BETWEEN w.week_start AND w.week_start + 6
           AND (g.level = 'network'
                OR (g.level = 'branch_type' AND a.type_name IS NOT DISTINCT FROM g.group_key)
                OR (g.level = 'branch' AND CAST(a.branch_id AS VARCHAR) = g.group_key))) AS active_users
FROM groups g CROSS JOIN weeks w
