-- Distinct active learners per branch, series and reporting week; the
-- total counts every row, a track series only rows of that track.
WITH act AS ${activity},
weeks AS (SELECT unnest(${weeks}) AS week_start),
series AS (
    SELECT DISTINCT branch_id, true AS is_total, '${total_series}' AS series FROM act
    UNION ALL
    SELECT DISTINCT branch_id, false AS is_total, track AS series FROM act WHERE track IS NOT NULL
),
grid AS (SELECT s.*, w.week_start FROM series s, weeks w)
SELECT g.branch_id, g.is_total, g.series, g.week_start,
       strftime(g.week_start, '%d/%m/%Y') || '-' || strftime(g.week_start + 6, '%d/%m/%Y') AS week_label,
       (SELECT count(DISTINCT a.user_id) FROM act a
         WHERE a.branch_id = g.branch_id
           AND a.lesson_date BETWEEN g.week_start AND g.week_start + 6
           AND (g.is_total OR a.track = g.series)) AS active_users
FROM grid g
