WITH
-- @include access_events
SELECT line_id, ip, ts, status, request FROM access_events e
WHERE ts > TIMESTAMP '2024-03-13 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM access_events b
                  WHERE b.ip = e.ip AND b.ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-13 23:59:59')
