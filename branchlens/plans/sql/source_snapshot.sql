-- Rows of every source table.
SELECT 'lessons_followup' AS table_name, count(*) AS rows FROM lessons_followup
UNION ALL SELECT 'users_new', count(*) FROM users_new
UNION ALL SELECT 'lessons_mapping', count(*) FROM lessons_mapping
UNION ALL SELECT 'branch', count(*) FROM branch
UNION ALL SELECT 'branch_types', count(*) FROM branch_types
UNION ALL SELECT 'tracks', count(*) FROM tracks
UNION ALL SELECT 'track_name', count(*) FROM track_name
UNION ALL SELECT 'mdl_role_assignments', count(*) FROM mdl_role_assignments
UNION ALL SELECT 'mdl_role', count(*) FROM mdl_role
UNION ALL SELECT 'branch_directory', count(*) FROM branch_directory
