WITH v AS ${counted_visits},
days AS (
  SELECT * FROM v WHERE lesson_date <= DATE '${as_of}'
  QUALIFY row_number() OVER (PARTITION BY user_id, lesson_date ORDER BY lesson_no DESC, track ASC NULLS LAST, track_id) = 1),
times AS (
  SELECT user_id, track, CAST((max(lesson_date) - min(lesson_date)) // 7 AS INTEGER) AS weeks,
         DATE '${as_of}' - max(lesson_date) > 28 AS stopped
  FROM days WHERE track IS NOT NULL GROUP BY user_id, track),
risks AS (
  SELECT t.track, t.weeks, (SELECT count(*) FROM times o WHERE o.track = t.track AND o.weeks >= t.weeks) AS at_risk,
         count(*) FILTER (WHERE t.stopped) AS stopped
  FROM times t GROUP BY t.track, t.weeks)
SELECT r.track, r.weeks, r.at_risk, r.stopped,
       (SELECT product(1 - p.stopped / p.at_risk) FROM risks p WHERE p.track = r.track AND p.weeks <= r.weeks) AS staying
FROM risks r
