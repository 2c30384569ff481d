-- One row per kept directory entry: recipient, subject, period and files.
WITH act AS ${activity},
d AS (
    SELECT id AS raw_id,
           CASE WHEN regexp_matches(id, '^\s*[+-]?[0-9]+\s*$$')
                THEN TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$$', 1) AS BIGINT) END AS branch_id,
           branch_name, branch_email, branch_type
    FROM branch_directory
),
names AS (SELECT DISTINCT branch_id, branch_name AS name FROM act)
SELECT d.raw_id AS entry_id, d.branch_id,
       ${recipient_sql} AS recipient,
       '${title}' || d.branch_name AS subject,
       strftime(DATE '${as_of}', '%d.%m.%Y') || ' - ' || strftime(DATE '${range_start}', '%d.%m.%Y') AS period,
       'Branch report for ' || n.name || '.csv' AS summary_file,
       n.name || ' branch summary graph.png' AS chart_file,
       n.name || ' branch member activity.csv' AS progress_file,
       strftime(DATE '${as_of}', '%Y-%m-%d') || ' ' AS archive_prefix
FROM d JOIN names n ON n.branch_id = d.branch_id
WHERE d.branch_id IS NOT NULL
  AND coalesce(d.branch_type NOT IN (1, 7, 9), true)
  AND d.branch_name IS NOT NULL AND d.branch_email IS NOT NULL
