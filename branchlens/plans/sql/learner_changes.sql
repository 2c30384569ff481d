WITH past AS (
  SELECT v.* FROM ${versions} v JOIN users_new u ON u.userid_connect = v.user_id
  WHERE (v.valid_from IS NULL OR v.valid_from <= ${moment}) AND (v.valid_to IS NULL OR v.valid_to > ${moment})
    AND (u.date_joined_lms IS NULL OR u.date_joined_lms <= ${moment})),
compared AS (
  SELECT u.userid_connect AS user_id, p.user_id IS NULL AS is_new,
         list_filter([CASE WHEN p.first_name IS DISTINCT FROM u.firstname_eng THEN 'firstname_eng' END,
                      CASE WHEN p.last_name IS DISTINCT FROM u.lastname_eng THEN 'lastname_eng' END,
                      CASE WHEN p.email IS DISTINCT FROM u.email THEN 'email' END,
                      CASE WHEN p.branch_id IS DISTINCT FROM u.branch_id THEN 'branch_id' END], lambda c: c IS NOT NULL) AS columns
  FROM users_new u LEFT JOIN past p ON p.user_id = u.userid_connect)
SELECT user_id, CASE WHEN is_new THEN 'added' ELSE 'changed' END AS change, CASE WHEN NOT is_new THEN columns END AS columns
FROM compared WHERE is_new OR len(columns) > 0
