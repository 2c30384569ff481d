-- Weekly distinct active learners by joining month.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
a AS (SELECT *, strftime(date_joined, '%Y-%m') AS cohort FROM act),
cohorts AS (SELECT DISTINCT cohort FROM a)
SELECT c.cohort, w.week_start,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.cohort IS NOT DISTINCT FROM c.cohort
          AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6) AS active_users
FROM cohorts c CROSS JOIN weeks w
