WITH
-- @include access_events
,
-- @include access_baseline
SELECT ip, status, proba_status_given_ip, ip_status_count FROM access_pairs
