-- Each visit counted under the first extract rule it fails.
WITH v AS (
    SELECT CASE
        WHEN f."timestamp" IS NULL THEN 'no_time'
        WHEN CAST(timezone('${tz}', to_timestamp(f."timestamp")) AS DATE)
             NOT BETWEEN DATE '${range_start}' AND DATE '${as_of}' THEN 'out_of_range'
        WHEN u.userid_connect IS NULL THEN 'unknown_user'
        WHEN b.id IS NULL OR b.active IS NULL THEN 'unknown_branch'
        WHEN bt.id IS NULL OR b.branch_type IN (1, 9) THEN 'excluded_branch_type'
        WHEN lm.lesson_id_connect IS NULL OR lm.serial_number IS NULL THEN 'unknown_lesson'
        WHEN t.track_id_connect IS NULL OR t.track_category IS NULL OR t.track_category IN (0, 8)
             OR t.track_type IS NULL OR t.track_type IN (0, 3) OR t.track_id_connect = 14
             THEN 'excluded_track'
        ELSE 'qualifies' END AS reason
    FROM lessons_followup f
    LEFT JOIN users_new u ON u.userid_connect = f.userid_connect
    LEFT JOIN branch b ON b.id = u.branch_id
    LEFT JOIN branch_types bt ON bt.id = b.branch_type
    LEFT JOIN lessons_mapping lm ON lm.lesson_id_connect = f.lesson_id_connect
    LEFT JOIN tracks t ON t.track_id_connect = f.track_id_connect
),
reasons AS (
    SELECT unnest(['no_time', 'out_of_range', 'unknown_user', 'unknown_branch',
                   'excluded_branch_type', 'unknown_lesson', 'excluded_track', 'qualifies']) AS reason
)
SELECT r.reason, (SELECT count(*) FROM v WHERE v.reason = r.reason) AS visits FROM reasons r
