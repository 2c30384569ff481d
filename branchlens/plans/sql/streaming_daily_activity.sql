-- Final learner-day rows over all visits: the best visit of each day.
WITH v AS ${counted_visits},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, lesson_date
                                 ORDER BY lesson_no DESC, track ASC NULLS LAST, track_id ASC) AS rn
    FROM v
)
SELECT user_id, lesson_date, track, CAST(lesson_no AS INTEGER) AS lesson_no, branch_id
FROM ranked WHERE rn = 1
