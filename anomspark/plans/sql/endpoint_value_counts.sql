WITH
-- @include page_views
SELECT endpoint, count(*) AS views FROM page_views GROUP BY endpoint
