-- Learners per track whose highest lesson is at least each lesson number.
WITH act AS ${activity},
r AS (SELECT track, user_id, max(lesson_no) AS reached FROM act WHERE track IS NOT NULL
      GROUP BY track, user_id),
lessons AS (SELECT track, unnest(range(1, max(reached) + 1)) AS lesson FROM r GROUP BY track)
SELECT l.track, CAST(l.lesson AS INTEGER) AS lesson,
       (SELECT count(*) FROM r WHERE r.track = l.track AND r.reached >= l.lesson) AS learners
FROM lessons l
