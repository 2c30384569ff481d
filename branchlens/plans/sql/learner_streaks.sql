-- Weeks active, longest and current run of consecutive active weeks.
WITH act AS ${activity},
wk AS (
    SELECT DISTINCT branch_id, user_id,
           CAST(list_position(${weeks}, lesson_date - CAST(dayofweek(lesson_date) AS INTEGER)) - 1 AS INTEGER) AS idx
    FROM act WHERE lesson_date >= DATE '${first_week}'
),
isl AS (
    SELECT *, idx - row_number() OVER (PARTITION BY branch_id, user_id ORDER BY idx) AS grp FROM wk
),
runs AS (
    SELECT branch_id, user_id, grp, count(*) AS len, max(idx) AS last_idx
    FROM isl GROUP BY branch_id, user_id, grp
)
SELECT branch_id, user_id,
       CAST(sum(len) AS INTEGER) AS weeks_active,
       CAST(max(len) AS INTEGER) AS longest_streak,
       CAST(coalesce(max(CASE WHEN last_idx = len(${weeks}) - 1 THEN len END), 0) AS INTEGER)
           AS current_streak
FROM runs GROUP BY branch_id, user_id
