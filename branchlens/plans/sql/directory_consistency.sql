-- Directory entries and branches that disagree.
WITH d AS (
    SELECT id AS raw_id,
           CASE WHEN regexp_matches(id, '^\s*[+-]?[0-9]+\s*$$')
                THEN TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$$', 1) AS BIGINT) END AS branch_id,
           branch_type
    FROM branch_directory
)
SELECT 'not_in_branch' AS issue, d.raw_id AS entry_id, d.branch_id, d.branch_type
FROM d WHERE d.branch_id IS NOT NULL AND d.branch_id NOT IN (SELECT id FROM branch)
UNION ALL
SELECT 'type_differs', d.raw_id, d.branch_id, b.branch_type
FROM d JOIN branch b ON b.id = d.branch_id
WHERE d.branch_type IS NOT NULL AND d.branch_type IS DISTINCT FROM b.branch_type
UNION ALL
SELECT 'missing_from_directory', CAST(NULL AS VARCHAR), b.id, b.branch_type
FROM branch b WHERE b.id NOT IN (SELECT branch_id FROM d WHERE branch_id IS NOT NULL)
