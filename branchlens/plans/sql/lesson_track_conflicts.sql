-- Visits opened under another track than the lesson's own.
SELECT f.lesson_id_connect AS lesson_id, l.track_name AS lesson_track_id, t.track_name AS visit_track_id,
       count(*) AS visits, count(DISTINCT f.userid_connect) AS learners
FROM lessons_followup f
JOIN lesson_tracks l ON l.lesson_id_connect = f.lesson_id_connect
JOIN tracks t ON t.track_id_connect = f.track_id_connect
WHERE l.track_name <> t.track_name
GROUP BY 1, 2, 3
