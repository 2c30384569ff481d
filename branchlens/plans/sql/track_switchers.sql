-- Learners active in more than one named track over the range, per branch,
-- tracks ordered by the first day studied, then by name.
WITH act AS ${activity},
firsts AS (
    SELECT branch_id, user_id, track, min(lesson_date) AS first_day
    FROM act WHERE track IS NOT NULL GROUP BY ALL
)
SELECT branch_id, user_id, count(*) AS n_tracks, list(track ORDER BY first_day, track) AS tracks
FROM firsts GROUP BY branch_id, user_id HAVING count(*) > 1
