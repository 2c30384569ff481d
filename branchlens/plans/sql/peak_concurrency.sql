-- At the start of each session: the sessions of its branch that are under way.
WITH v AS (SELECT DISTINCT user_id, branch_id, visited_at FROM ${counted_visits}
           WHERE lesson_date BETWEEN DATE '${range_start}' AND DATE '${as_of}'),
flagged AS (SELECT *, CASE WHEN visited_at - lag(visited_at) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
            FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visited_at)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY visited_at) AS session FROM flagged),
sessions AS (SELECT branch_id, min(visited_at) AS started_at, max(visited_at) AS ended_at FROM numbered GROUP BY user_id, branch_id, session),
levels AS (
  SELECT s.branch_id, s.started_at, (SELECT count(*) FROM sessions o WHERE o.branch_id = s.branch_id
                                     AND o.started_at <= s.started_at AND o.ended_at >= s.started_at) AS learners
  FROM (SELECT DISTINCT branch_id, started_at FROM sessions) s),
placed AS (
  SELECT *, CAST(timezone('${tz}', to_timestamp(started_at)) AS DATE) AS day,
         day - CAST(dayofweek(day) AS INTEGER) AS week_start
  FROM levels)
SELECT branch_id, week_start, max(learners) AS learners, arg_min(started_at, (-learners, started_at)) AS reached_at
FROM placed WHERE week_start >= DATE '${first_week}' GROUP BY branch_id, week_start
