-- The manifest row of the one-branch test run.
WITH act AS ${activity},
names AS (SELECT DISTINCT branch_id, branch_name AS name FROM act WHERE branch_id = ${branch_id})
SELECT branch_id, '${test_recipient}' AS recipient,
       '${title}' || CAST(branch_id AS VARCHAR) AS subject,
       strftime(DATE '${as_of}', '%d.%m.%Y') || ' - ' || strftime(DATE '${range_start}', '%d.%m.%Y') AS period,
       'Branch report for ' || name || '.csv' AS summary_file,
       name || ' branch summary graph.png' AS chart_file,
       name || ' branch member activity.csv' AS progress_file,
       strftime(DATE '${as_of}', '%Y-%m-%d') || ' ' AS archive_prefix
FROM names
