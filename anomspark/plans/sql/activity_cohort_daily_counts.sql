WITH
-- @include page_views
, counts AS (
    SELECT cohort_id, date, count(endpoint) AS pages FROM page_views GROUP BY cohort_id, date
),
days AS (
    SELECT cohort_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM counts GROUP BY cohort_id
),
series AS (
    SELECT d.cohort_id AS k, datediff('day', DATE '1970-01-01', d.date) AS b, coalesce(c.pages, 0) AS x
    FROM days d LEFT JOIN counts c ON c.cohort_id IS NOT DISTINCT FROM d.cohort_id AND c.date = d.date
),
-- @include ew_bands span=30 weight=3.5 frame=2000
SELECT k AS cohort_id, DATE '1970-01-01' + CAST(b AS INTEGER) AS date, CAST(x AS BIGINT) AS pages,
       midband, ub, lb, pct_b
FROM bands
