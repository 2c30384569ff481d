-- Per track and highest lesson reached in the reporting weeks: learners,
-- those of them not active in the last ${k} weeks, and the share.
WITH act AS ${activity},
a AS (
    SELECT user_id, track, lesson_no, lesson_date - CAST(dayofweek(lesson_date) AS INTEGER) AS week_start
    FROM act WHERE lesson_date >= DATE '${first_week}'
),
last AS (SELECT user_id, max(week_start) AS last_week FROM a GROUP BY user_id),
top AS (SELECT user_id, track, max(lesson_no) AS lesson FROM a WHERE track IS NOT NULL GROUP BY user_id, track),
counts AS (
    SELECT t.track, t.lesson, count(*) AS learners,
           count(*) FILTER (WHERE ${k} >= len(${weeks})
                            OR l.last_week < list_extract(${weeks}, len(${weeks}) - ${k} + 1)) AS stopped_learners
    FROM top t JOIN last l USING (user_id)
    GROUP BY t.track, t.lesson
)
SELECT track, CAST(lesson AS INTEGER) AS lesson, learners, stopped_learners,
       stopped_learners / learners AS stop_rate
FROM counts
