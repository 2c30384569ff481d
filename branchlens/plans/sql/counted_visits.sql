-- Visits meeting every extract rule except the date range, with their day.
SELECT f.userid_connect AS user_id,
       f.track_id_connect AS track_id,
       CAST(timezone('${tz}', to_timestamp(f."timestamp")) AS DATE) AS lesson_date,
       lm.serial_number AS lesson_no,
       tn.track_name AS track,
       b.id AS branch_id,
       f."timestamp" AS visited_at
FROM lessons_followup f
JOIN users_new u ON u.userid_connect = f.userid_connect
JOIN branch b ON b.id = u.branch_id
JOIN branch_types bt ON bt.id = b.branch_type
JOIN lessons_mapping lm ON lm.lesson_id_connect = f.lesson_id_connect
JOIN tracks t ON t.track_id_connect = f.track_id_connect
LEFT JOIN track_name tn ON tn.id = t.track_name
WHERE b.active IS NOT NULL
  AND b.branch_type NOT IN (1, 9)
  AND lm.serial_number IS NOT NULL
  AND t.track_id_connect <> 14
  AND t.track_category NOT IN (0, 8)
  AND t.track_type NOT IN (0, 3)
  AND f."timestamp" IS NOT NULL
