WITH
-- @include page_views
, counts AS (
    SELECT date, count(endpoint) AS pages FROM page_views GROUP BY date
),
days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM counts
),
filled AS (
    SELECT d.date, coalesce(c.pages, 0) AS pages FROM days d LEFT JOIN counts c ON c.date = d.date
),
spans AS (
    SELECT unnest([7, 14, 30, 90]) AS span
),
idx AS (
    SELECT s.span, f.date, f.pages,
           datediff('day', (SELECT min(date) FROM filled), f.date) AS i,
           list({'i': datediff('day', (SELECT min(date) FROM filled), f.date), 'x': CAST(f.pages AS DOUBLE)})
               OVER (PARTITION BY s.span ORDER BY f.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hist,
           min(f.pages) OVER (PARTITION BY s.span ORDER BY f.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mn,
           max(f.pages) OVER (PARTITION BY s.span ORDER BY f.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
    FROM filled f, spans s
),
sums AS (
    SELECT *, 1 - 2.0 / (span + 1) AS r,
           list_sum(list_transform(hist, lambda e: e.x * pow(1 - 2.0 / (span + 1), i - e.i))) AS swx,
           list_sum(list_transform(hist, lambda e: e.x * e.x * pow(1 - 2.0 / (span + 1), i - e.i))) AS swxx
    FROM idx
),
w AS (
    SELECT *, (1 - pow(r, i + 1)) / (1 - r) AS sw, (1 - pow(r, 2 * (i + 1))) / (1 - r * r) AS sww FROM sums
)
SELECT CAST(span AS INTEGER) AS span, date, CAST(pages AS BIGINT) AS pages, swx / sw AS ewm_mean,
       CASE WHEN i = 0 THEN NULL WHEN mn = mx THEN 0.0
            ELSE sqrt(greatest(swxx / sw - (swx / sw) * (swx / sw), 0.0) * sw * sw / (sw * sw - sww)) END AS ewm_std
FROM w
