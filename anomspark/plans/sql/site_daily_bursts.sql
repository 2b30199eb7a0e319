WITH
-- @include page_views
, series AS (
    SELECT 0 AS k, datediff('day', DATE '1970-01-01', date) AS b, count(endpoint) AS x
    FROM page_views GROUP BY ALL
),
-- @include ew_bands span=30 weight=3 frame=2000
SELECT DATE '1970-01-01' + CAST(b AS INTEGER) AS date, CAST(x AS BIGINT) AS pages, midband, ub, lb, pct_b
FROM bands WHERE pct_b > 1
