WITH
-- @include access_events
SELECT ip, status, count(*) AS events, count(destination) AS with_referrer FROM access_events GROUP BY ip, status
