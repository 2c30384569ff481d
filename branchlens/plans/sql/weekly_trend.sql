-- Least-squares trend of each branch's weekly total, ranked by slope.  The
-- sums are integers; slope = (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2).
WITH s AS ${summary},
t AS (
    SELECT branch_id, CAST(list_position(${weeks}, week_start) - 1 AS BIGINT) AS x,
           CAST(active_users AS BIGINT) AS y
    FROM s WHERE is_total
),
l AS (
    SELECT branch_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM t GROUP BY branch_id
),
f AS (
    SELECT branch_id, CAST(n AS INTEGER) AS weeks,
           CASE WHEN n * sxx - sx * sx <> 0
                THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope,
           CASE WHEN n * sxx - sx * sx <> 0
                THEN CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS intercept
    FROM l
)
SELECT branch_id, weeks, slope, intercept,
       CAST(row_number() OVER (ORDER BY slope DESC NULLS LAST, branch_id) AS INTEGER) AS rank
FROM f
