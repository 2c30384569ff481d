-- The branch summary with each day counted under the branch that the learner
-- belonged to then: the one left by the first later move, or else today's.
WITH visits AS (
    SELECT f.userid_connect AS user_id, f.track_id_connect AS track_id, lm.serial_number AS lesson_no, tn.track_name AS track,
           CAST(timezone('${tz}', to_timestamp(f."timestamp")) AS DATE) AS lesson_date
    FROM lessons_followup f
    JOIN lessons_mapping lm ON lm.lesson_id_connect = f.lesson_id_connect
    JOIN tracks t ON t.track_id_connect = f.track_id_connect
    LEFT JOIN track_name tn ON tn.id = t.track_name
    WHERE lm.serial_number IS NOT NULL AND t.track_id_connect <> 14 AND t.track_category NOT IN (0, 8) AND t.track_type NOT IN (0, 3)
),
days AS (
    SELECT user_id, lesson_date, track FROM visits
    WHERE lesson_date BETWEEN DATE '${range_start}' AND DATE '${as_of}'
    QUALIFY row_number() OVER (PARTITION BY user_id, lesson_date ORDER BY lesson_no DESC, track ASC NULLS LAST, track_id ASC) = 1
),
later_moves AS (
    SELECT d.user_id, d.lesson_date, m.from_branch_id,
           row_number() OVER (PARTITION BY d.user_id, d.lesson_date ORDER BY m.moved_at, m.move_id) AS n
    FROM days d JOIN branch_moves m ON m.userid_connect = d.user_id
     AND CAST(timezone('${tz}', to_timestamp(m.moved_at)) AS DATE) > d.lesson_date
),
act AS (
    SELECT p.* FROM (
        SELECT d.*, CASE WHEN m.n IS NULL THEN u.branch_id ELSE m.from_branch_id END AS branch_id
        FROM days d JOIN users_new u ON u.userid_connect = d.user_id
        LEFT JOIN later_moves m ON m.user_id = d.user_id AND m.lesson_date = d.lesson_date AND m.n = 1) p
    JOIN branch b ON b.id = p.branch_id
    JOIN branch_types bt ON bt.id = b.branch_type
    WHERE b.active IS NOT NULL AND b.branch_type NOT IN (1, 9)
),
series AS (
    SELECT DISTINCT branch_id, true AS is_total, '${total_series}' AS series FROM act
    UNION ALL
    SELECT DISTINCT branch_id, false, track FROM act WHERE track IS NOT NULL
)
SELECT s.branch_id, s.is_total, s.series, w.week_start,
       strftime(w.week_start, '%d/%m/%Y') || '-' || strftime(w.week_start + 6, '%d/%m/%Y') AS week_label,
       (SELECT count(DISTINCT a.user_id) FROM act a
         WHERE a.branch_id = s.branch_id AND a.lesson_date BETWEEN w.week_start AND w.week_start + 6
           AND (s.is_total OR a.track = s.series)) AS active_users
FROM series s, (SELECT unnest(${weeks}) AS week_start) w
