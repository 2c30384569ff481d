-- For every moment at which something changed, and the time before, each
-- detail is looked up as the value of its first later change.
WITH changes AS (
  SELECT userid_connect AS user_id, field, changed_at AS since, change_id AS id, old_value AS value FROM profile_changes
  WHERE field IN ('firstname_eng', 'lastname_eng', 'email') AND changed_at IS NOT NULL
  UNION ALL
  SELECT userid_connect, 'branch_id', moved_at, move_id, CAST(from_branch_id AS VARCHAR) FROM branch_moves WHERE moved_at IS NOT NULL),
moments AS (
  SELECT userid_connect AS user_id, NULL AS since FROM users_new
  UNION
  SELECT user_id, since FROM changes WHERE user_id IN (SELECT userid_connect FROM users_new)),
later AS (
  SELECT m.user_id, m.since, c.field, arg_min(struct_pack(v := c.value), (c.since, c.id)) AS held
  FROM moments m JOIN changes c ON c.user_id = m.user_id AND (m.since IS NULL OR c.since > m.since)
  GROUP BY m.user_id, m.since, c.field),
states AS (
  SELECT m.user_id, m.since,
         CASE WHEN f.held IS NULL THEN u.firstname_eng ELSE f.held.v END AS first_name,
         CASE WHEN l.held IS NULL THEN u.lastname_eng ELSE l.held.v END AS last_name,
         CASE WHEN e.held IS NULL THEN u.email ELSE e.held.v END AS email,
         CASE WHEN b.held IS NULL THEN u.branch_id ELSE CAST(b.held.v AS BIGINT) END AS branch_id
  FROM moments m JOIN users_new u ON u.userid_connect = m.user_id
  LEFT JOIN later f ON f.user_id = m.user_id AND f.since IS NOT DISTINCT FROM m.since AND f.field = 'firstname_eng'
  LEFT JOIN later l ON l.user_id = m.user_id AND l.since IS NOT DISTINCT FROM m.since AND l.field = 'lastname_eng'
  LEFT JOIN later e ON e.user_id = m.user_id AND e.since IS NOT DISTINCT FROM m.since AND e.field = 'email'
  LEFT JOIN later b ON b.user_id = m.user_id AND b.since IS NOT DISTINCT FROM m.since AND b.field = 'branch_id'),
begun AS (
  SELECT * FROM states
  QUALIFY since IS NULL OR (first_name, last_name, email, branch_id) IS DISTINCT FROM
    lag((first_name, last_name, email, branch_id)) OVER (PARTITION BY user_id ORDER BY since NULLS FIRST))
SELECT user_id, since AS valid_from, lead(since) OVER (PARTITION BY user_id ORDER BY since NULLS FIRST) AS valid_to,
       first_name, last_name, email, branch_id
FROM begun
