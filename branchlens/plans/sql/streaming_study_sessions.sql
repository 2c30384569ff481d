-- Visits of one learner with pauses of at most half an hour, over all visits.
WITH v AS (SELECT DISTINCT user_id, branch_id, visited_at FROM ${counted_visits}),
flagged AS (SELECT *, CASE WHEN visited_at - lag(visited_at) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
            FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visited_at)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY visited_at) AS session FROM flagged)
SELECT user_id, branch_id, min(visited_at) AS started_at, max(visited_at) AS ended_at
FROM numbered GROUP BY user_id, branch_id, session
