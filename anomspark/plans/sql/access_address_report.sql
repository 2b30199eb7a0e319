WITH
-- @include access_events
,
-- @include access_baseline
, series AS (
    SELECT ip AS k, CAST(epoch(date_trunc('hour', ts)) / 3600 AS BIGINT) AS b, count(*) AS x
    FROM access_events GROUP BY ALL
),
-- @include ew_bands span=30 weight=3.5 frame=2000
, q AS (
    SELECT quantile_cont(size_mb, 0.25) AS q1, quantile_cont(size_mb, 0.75) AS q3 FROM access_events
),
found AS (
    SELECT s.ip, count(*) AS events, min(s.ts) AS first_seen, max(s.ts) AS last_seen,
           NOT bool_or(s.ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-13 23:59:59') AS is_new,
           count(*) FILTER (ip_proba < 0.2 AND proba_status_given_ip < 0.2) AS unusual_events,
           any_value(coalesce(h.n, 0)) AS burst_hours,
           count(*) FILTER (size_mb < q1 - 3 * (q3 - q1) OR size_mb > q3 + 3 * (q3 - q1)) AS size_outliers
    FROM access_scored s CROSS JOIN q LEFT JOIN (SELECT k, count(*) AS n FROM bands WHERE pct_b > 1 GROUP BY k) h ON h.k = s.ip
    GROUP BY s.ip
)
SELECT *, CAST(is_new AS INTEGER) + CAST(unusual_events > 0 AS INTEGER) + CAST(burst_hours > 0 AS INTEGER)
          + CAST(size_outliers > 0 AS INTEGER) AS detectors
FROM found
