WITH
-- @include access_events
, c AS (SELECT ip, count(*) AS ip_count FROM access_events GROUP BY ip)
SELECT ip, ip_count, ip_count / (SELECT count(*) FROM access_events) AS ip_proba
FROM c WHERE ip_count / (SELECT count(*) FROM access_events) < 0.01
