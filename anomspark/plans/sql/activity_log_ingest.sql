WITH
-- @include page_views
SELECT line_id, date, ts, endpoint, user_id, cohort_id, source_ip FROM page_views
