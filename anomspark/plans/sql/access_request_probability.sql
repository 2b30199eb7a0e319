WITH
-- @include access_events
, c AS (SELECT replace(request, 'HTTP/1.1', '') AS request, count(*) AS request_count FROM access_events GROUP BY 1)
SELECT request, request_count, request_count / (SELECT count(*) FROM access_events) AS request_proba FROM c
