WITH
-- @include page_views
, c AS (SELECT endpoint, count(*) AS views FROM page_views GROUP BY endpoint)
SELECT endpoint, views, views / (SELECT count(endpoint) FROM page_views) AS proba
FROM c WHERE views / (SELECT count(endpoint) FROM page_views) < 0.01
