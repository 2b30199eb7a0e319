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
)
SELECT d.user_id, d.date, CAST(coalesce(c.pages, 0) AS BIGINT) AS pages
FROM days d LEFT JOIN counts c ON c.user_id = d.user_id AND c.date = d.date
