WITH
-- @include page_views
, series AS (
    SELECT user_id AS k, datediff('day', DATE '1970-01-01', date) AS b, count(endpoint) AS x
    FROM page_views GROUP BY ALL
),
-- @include ew_bands span=30 weight=3.5 frame=2000
, flagged AS (
    SELECT k AS user_id, DATE '1970-01-01' + CAST(b AS INTEGER) AS date FROM bands WHERE pct_b > 1
),
minutes AS (
    SELECT user_id, date, max(n) AS busiest_minute
    FROM (SELECT user_id, date, date_trunc('minute', ts) AS minute, count(endpoint) AS n FROM page_views GROUP BY ALL)
    GROUP BY ALL
)
SELECT f.user_id, f.date, count(*) AS pages, count(DISTINCT v.endpoint) AS endpoints,
       count(DISTINCT v.endpoint) FILTER (NOT EXISTS (
           SELECT 1 FROM page_views e WHERE e.user_id = v.user_id AND e.endpoint = v.endpoint AND e.date < v.date)) AS new_endpoints,
       count(DISTINCT v.endpoint) / (SELECT count(DISTINCT endpoint) FROM page_views) AS site_share,
       count(DISTINCT v.source_ip) AS ips, any_value(m.busiest_minute) AS busiest_minute,
       min(v.ts) AS first_view, max(v.ts) AS last_view
FROM flagged f
JOIN page_views v ON v.user_id = f.user_id AND v.date = f.date AND v.endpoint IS NOT NULL
JOIN minutes m ON m.user_id = f.user_id AND m.date = f.date
GROUP BY f.user_id, f.date
