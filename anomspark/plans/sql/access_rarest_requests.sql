WITH
-- @include access_events
, c AS (SELECT replace(request, 'HTTP/1.1', '') AS request, count(*) AS request_count FROM access_events GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY request_count, CAST(request AS BLOB)) AS INTEGER) AS rank, request, request_count
FROM c ORDER BY request_count, CAST(request AS BLOB) LIMIT 10
