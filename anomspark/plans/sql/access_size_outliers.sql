WITH
-- @include access_events
, q AS (
    SELECT quantile_cont(size_mb, 0.25) AS q1, quantile_cont(size_mb, 0.75) AS q3 FROM access_events
),
m AS (SELECT unnest([1.5, 3.0]) AS multiplier),
f AS (SELECT m.multiplier, q1 - m.multiplier * (q3 - q1) AS lower, q3 + m.multiplier * (q3 - q1) AS upper FROM q, m)
SELECT f.multiplier, e.line_id, e.size_mb, f.lower, f.upper,
       CASE WHEN e.size_mb < f.lower THEN 'lower' ELSE 'upper' END AS side
FROM access_events e, f
WHERE e.size_mb < f.lower OR e.size_mb > f.upper
