WITH
-- @include page_views
, series AS (
    SELECT user_id AS k, datediff('day', DATE '1970-01-01', date) AS b, count(endpoint) AS x
    FROM page_views GROUP BY ALL
),
-- @include ew_bands span=30 weight=3.5 frame=2000
SELECT v.line_id, v.user_id, v.date, v.ts, v.endpoint, v.cohort_id, v.source_ip
FROM page_views v
WHERE EXISTS (SELECT 1 FROM bands f
              WHERE f.pct_b > 1 AND f.k = v.user_id AND f.b = datediff('day', DATE '1970-01-01', v.date))
