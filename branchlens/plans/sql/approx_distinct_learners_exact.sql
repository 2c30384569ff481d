-- Exact distinct learners per branch and month over all visits (the value
-- the estimates approximate).
WITH v AS ${counted_visits}
SELECT branch_id, date_trunc('month', lesson_date)::DATE AS month,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS learners_estimate
FROM v GROUP BY 1, 2
