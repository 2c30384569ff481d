-- Week-over-week change of each branch's total.
WITH s AS ${summary},
t AS (
    SELECT branch_id, week_start, active_users,
           lag(active_users) OVER (PARTITION BY branch_id ORDER BY week_start) AS previous_users
    FROM s WHERE is_total
)
SELECT branch_id, week_start, active_users, previous_users,
       active_users - previous_users AS change,
       CASE WHEN previous_users IS NULL OR previous_users = 0 THEN NULL
            ELSE CAST(active_users - previous_users AS DOUBLE) / previous_users END AS change_ratio
FROM t
