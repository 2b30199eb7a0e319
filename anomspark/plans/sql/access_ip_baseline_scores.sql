WITH
-- @include access_events
,
-- @include access_baseline
SELECT line_id, ip, ts, status, ip_proba FROM access_scored
