WITH
-- @include page_views
SELECT cohort_id, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT source_ip) AS ips,
       count(DISTINCT endpoint) AS endpoints
FROM page_views GROUP BY cohort_id
