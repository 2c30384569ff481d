-- Activity rows: one per learner and day over the trailing range, the
-- qualifying visit of highest lesson, with the user's highest role.
WITH visits AS (
    SELECT f.userid_connect AS user_id,
           f.track_id_connect AS track_id,
           CAST(timezone('${tz}', to_timestamp(f."timestamp")) AS DATE) AS lesson_date,
           lm.serial_number AS lesson_no,
           tn.track_name AS track,
           u.firstname_eng AS first_name,
           u.lastname_eng AS last_name,
           u.email AS email,
           CAST(timezone('${tz}', to_timestamp(u.date_joined_lms)) AS DATE) AS date_joined,
           b.id AS branch_id,
           b.short_name AS branch_name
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
      AND CAST(timezone('${tz}', to_timestamp(f."timestamp")) AS DATE)
          BETWEEN DATE '${range_start}' AND DATE '${as_of}'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, lesson_date
                                 ORDER BY lesson_no DESC, track ASC NULLS LAST, track_id ASC) AS rn
    FROM visits
),
roles AS (
    SELECT userid AS user_id,
           max(CASE WHEN roleid IN (24, 25, 28) THEN 0 ELSE roleid END) AS role_id
    FROM mdl_role_assignments
    WHERE userid IS NOT NULL
    GROUP BY userid
)
SELECT r.user_id, r.lesson_date, r.first_name, r.last_name, r.email, r.date_joined, r.track,
       CAST(r.lesson_no AS INTEGER) AS lesson_no, r.branch_id, r.branch_name,
       ro.role_id, m.shortname AS role_name
FROM ranked r
LEFT JOIN roles ro ON ro.user_id = r.user_id
LEFT JOIN mdl_role m ON m.id = ro.role_id
WHERE r.rn = 1
