-- Chart data: total line, trend line and a bar per track and week.
WITH s AS ${summary},
x AS (SELECT *, CAST(list_position(${weeks}, week_start) - 1 AS INTEGER) AS week_index FROM s),
l AS (
    SELECT branch_id, regr_slope(active_users, week_index) AS slope,
           regr_intercept(active_users, week_index) AS intercept
    FROM x WHERE is_total GROUP BY branch_id
),
lt AS (SELECT branch_id, max(series) AS last_track FROM x WHERE NOT is_total GROUP BY branch_id)
SELECT branch_id, 'total' AS kind, series, week_index, CAST(active_users AS DOUBLE) AS value,
       true AS plotted
FROM x WHERE is_total
UNION ALL
SELECT x.branch_id, 'trend', '${trend_series}', x.week_index,
       CASE WHEN l.slope IS NULL THEN NULL ELSE l.intercept + l.slope * x.week_index END, true
FROM x JOIN l ON l.branch_id = x.branch_id WHERE x.is_total
UNION ALL
SELECT x.branch_id, 'bar', x.series, x.week_index, CAST(x.active_users AS DOUBLE),
       x.series <> lt.last_track
FROM x JOIN lt ON lt.branch_id = x.branch_id WHERE NOT x.is_total
