WITH
-- @include page_views
, counts AS (
    SELECT user_id, date, count(endpoint) AS pages FROM page_views GROUP BY user_id, date
),
spans AS (
    SELECT user_id, min(date) AS lo, max(date) AS hi FROM counts GROUP BY user_id
),
days AS (
    SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
),
series AS (
    SELECT d.user_id AS k, datediff('day', DATE '1970-01-01', d.date) AS b, coalesce(c.pages, 0) AS x
    FROM days d LEFT JOIN counts c ON c.user_id = d.user_id AND c.date = d.date
),
-- @include ew_bands span=30 weight=3.5 frame=2000
SELECT k AS user_id, DATE '1970-01-01' + CAST(b AS INTEGER) AS date, CAST(x AS BIGINT) AS pages,
       midband, ub, lb, pct_b
FROM bands
