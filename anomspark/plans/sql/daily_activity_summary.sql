WITH
-- @include page_views
SELECT date, count(endpoint) AS pages_accessed, count(DISTINCT user_id) AS users,
       count(DISTINCT source_ip) AS ips
FROM page_views GROUP BY date
