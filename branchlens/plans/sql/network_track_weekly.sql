-- Weekly distinct active learners per track across all branches.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
tracks AS (SELECT DISTINCT track FROM act WHERE track IS NOT NULL)
SELECT t.track, w.week_start,
       (SELECT count(DISTINCT user_id) FROM act a WHERE a.track = t.track
          AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6) AS active_users
FROM tracks t CROSS JOIN weeks w
