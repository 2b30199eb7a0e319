WITH
-- @include page_views
, counts AS (
    SELECT date, count(endpoint) AS pages FROM page_views GROUP BY date
),
days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM counts
)
SELECT d.date, CAST(coalesce(c.pages, 0) AS BIGINT) AS pages
FROM days d LEFT JOIN counts c ON c.date = d.date
