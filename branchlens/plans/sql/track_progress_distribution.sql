-- Learners per track and highest lesson reached.
WITH act AS ${activity},
r AS (SELECT track, user_id, max(lesson_no) AS reached FROM act WHERE track IS NOT NULL
      GROUP BY track, user_id)
SELECT track, CAST(reached AS INTEGER) AS reached, count(*) AS learners
FROM r GROUP BY track, reached
