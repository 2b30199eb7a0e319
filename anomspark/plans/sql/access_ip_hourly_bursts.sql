WITH
-- @include access_events
, series AS (
    SELECT ip AS k, CAST(epoch(date_trunc('hour', ts)) / 3600 AS BIGINT) AS b, count(*) AS x
    FROM access_events GROUP BY ALL
),
-- @include ew_bands span=30 weight=3.5 frame=2000
SELECT k AS ip, TIMESTAMP '1970-01-01 00:00:00' + to_hours(b) AS hour, CAST(x AS BIGINT) AS requests,
       midband, ub, lb, pct_b
FROM bands WHERE pct_b > 1
