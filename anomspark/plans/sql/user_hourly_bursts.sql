WITH
-- @include page_views
, series AS (
    SELECT user_id AS k, CAST(epoch(date_trunc('hour', ts)) / 3600 AS BIGINT) AS b, count(endpoint) AS x
    FROM page_views GROUP BY ALL
),
-- @include ew_bands span=30 weight=3.5 frame=2000
SELECT k AS user_id, TIMESTAMP '1970-01-01 00:00:00' + to_hours(b) AS hour, CAST(x AS BIGINT) AS pages,
       midband, ub, lb, pct_b
FROM bands WHERE pct_b > 1
