WITH
-- @include access_events
SELECT line_id, ip, ts, request, status, size_mb, destination, request_agent FROM access_events
