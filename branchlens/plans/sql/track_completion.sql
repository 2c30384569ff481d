-- Learners per track, those who finished it in the range, and their median weeks.
WITH v AS ${counted_visits},
days AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, lesson_date
                                                ORDER BY lesson_no DESC, track ASC NULLS LAST, track_id ASC) AS rn
                   FROM v WHERE lesson_date <= DATE '${as_of}')
    WHERE rn = 1 AND track IS NOT NULL
),
last AS (
    SELECT n.track_name AS track, max(m.serial_number) AS last_lesson
    FROM lesson_tracks l JOIN track_name n ON n.id = l.track_name
    LEFT JOIN lessons_mapping m ON m.lesson_id_connect = l.lesson_id_connect
    GROUP BY 1
),
learner AS (
    SELECT d.track, l.last_lesson, d.user_id, min(lesson_date) AS first_day, max(lesson_date) AS last_day,
           min(CASE WHEN lesson_no >= last_lesson THEN lesson_date END) AS finish_day
    FROM days d LEFT JOIN last l ON l.track = d.track
    GROUP BY 1, 2, 3
)
SELECT track, last_lesson, count(*) AS learners,
       count(*) FILTER (WHERE finish_day >= DATE '${range_start}') AS finished,
       CAST(median(((finish_day - dayofweek(finish_day)::INTEGER) - (first_day - dayofweek(first_day)::INTEGER)) / 7.0)
            FILTER (WHERE finish_day >= DATE '${range_start}') AS DOUBLE) AS median_weeks
FROM learner WHERE last_day >= DATE '${range_start}'
GROUP BY 1, 2
