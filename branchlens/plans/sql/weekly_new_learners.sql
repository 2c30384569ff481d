-- Learners whose first active day in the range falls in each week.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
firsts AS (SELECT branch_id, user_id, min(lesson_date) AS first_day FROM act GROUP BY branch_id, user_id),
branches AS (SELECT DISTINCT branch_id FROM act)
SELECT b.branch_id, w.week_start,
       (SELECT count(*) FROM firsts f WHERE f.branch_id = b.branch_id
          AND f.first_day BETWEEN w.week_start AND w.week_start + 6) AS new_learners
FROM branches b CROSS JOIN weeks w
