WITH
-- @include access_events
SELECT count(*) FILTER (WHERE ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-13 23:59:59') AS baseline_rows,
       count(*) AS total_rows,
       count(*) FILTER (WHERE ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-13 23:59:59') / count(*) AS share
FROM access_events
