-- Seconds from a learner's first visit to a lesson to the next visit to a higher one of the same track.
WITH v AS (
  SELECT DISTINCT c.user_id, c.track_id, f.lesson_id_connect AS lesson_id, c.lesson_no, c.visited_at
  FROM ${counted_visits} c JOIN lessons_followup f ON f.userid_connect = c.user_id AND f.track_id_connect = c.track_id AND f."timestamp" = c.visited_at
  JOIN lessons_mapping m ON m.lesson_id_connect = f.lesson_id_connect AND m.serial_number = c.lesson_no
  WHERE c.lesson_date <= DATE '${as_of}'),
firsts AS (SELECT user_id, track_id, lesson_id, lesson_no, min(visited_at) AS first_at FROM v GROUP BY ALL)
SELECT f.user_id, f.track_id, f.lesson_id, min(v.visited_at) - f.first_at AS seconds
FROM firsts f JOIN v ON v.user_id = f.user_id AND v.track_id = f.track_id AND v.lesson_no > f.lesson_no AND v.visited_at > f.first_at
GROUP BY f.user_id, f.track_id, f.lesson_id, f.first_at
