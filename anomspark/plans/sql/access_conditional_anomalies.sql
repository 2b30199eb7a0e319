WITH
-- @include access_events
,
-- @include access_baseline
SELECT line_id, ip, ts, status, ip_proba, proba_status_given_ip FROM access_scored
WHERE ip_proba < 0.2 AND proba_status_given_ip < 0.2
