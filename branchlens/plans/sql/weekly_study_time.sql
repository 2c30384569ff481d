-- Study sessions (pauses of at most half an hour) per branch and reporting week.
WITH v AS (SELECT DISTINCT user_id, branch_id, visited_at, lesson_date FROM ${counted_visits}
           WHERE lesson_date BETWEEN DATE '${range_start}' AND DATE '${as_of}'),
flagged AS (SELECT *, CASE WHEN visited_at - lag(visited_at) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
            FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visited_at)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY visited_at) AS session FROM flagged),
sessions AS (SELECT user_id, branch_id, session, min(lesson_date) AS day, max(visited_at) - min(visited_at) AS seconds
             FROM numbered GROUP BY 1, 2, 3),
weeks AS (SELECT unnest(${weeks}) AS week_start),
branches AS (SELECT DISTINCT branch_id FROM v)
SELECT b.branch_id, w.week_start, count(s.session) AS sessions, count(DISTINCT s.user_id) AS learners,
       CAST(coalesce(sum(s.seconds), 0) AS BIGINT) AS study_seconds
FROM branches b CROSS JOIN weeks w
LEFT JOIN sessions s ON s.branch_id = b.branch_id AND s.day >= w.week_start AND s.day < w.week_start + 7
GROUP BY 1, 2
