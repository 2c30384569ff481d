-- Each granted user's highest role after demoting roles 24, 25 and 28 to 0.
WITH r AS (
    SELECT userid AS user_id,
           max(CASE WHEN roleid IN (24, 25, 28) THEN 0 ELSE roleid END) AS role_id
    FROM mdl_role_assignments
    WHERE userid IS NOT NULL
    GROUP BY userid
)
SELECT r.user_id, r.role_id, m.shortname AS role_name,
       CASE WHEN list_contains(${staff_roles}, m.shortname) THEN 'Yes' ELSE 'No' END AS staff
FROM r LEFT JOIN mdl_role m ON m.id = r.role_id
