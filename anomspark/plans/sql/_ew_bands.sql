ew_idx AS (
    SELECT *, b - min(b) OVER (PARTITION BY k) AS i FROM series
),
ew_win AS (
    SELECT *,
           list({'i': i, 'x': CAST(x AS DOUBLE)}) OVER (PARTITION BY k ORDER BY i
                RANGE BETWEEN {frame} PRECEDING AND CURRENT ROW) AS hist,
           min(x) OVER (PARTITION BY k ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mn,
           max(x) OVER (PARTITION BY k ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx,
           count(*) OVER (PARTITION BY k ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nobs
    FROM ew_idx
),
ew_sums AS (
    SELECT *,
           list_sum(list_transform(hist, lambda e: e.x * pow(1 - 2.0 / ({span} + 1), i - e.i))) AS swx,
           list_sum(list_transform(hist, lambda e: e.x * e.x * pow(1 - 2.0 / ({span} + 1), i - e.i))) AS swxx,
           (1 - pow(1 - 2.0 / ({span} + 1), i + 1)) / (2.0 / ({span} + 1)) AS sw,
           (1 - pow(1 - 2.0 / ({span} + 1), 2 * (i + 1))) / (1 - pow(1 - 2.0 / ({span} + 1), 2)) AS sww
    FROM ew_win
),
ew_moments AS (
    SELECT *, swx / sw AS midband,
           CASE WHEN i = 0 THEN NULL
                WHEN mn = mx AND (nobs = i + 1 OR mx = 0) THEN 0.0
                ELSE sqrt(greatest(swxx / sw - (swx / sw) * (swx / sw), 0.0) * sw * sw / (sw * sw - sww))
           END AS sd
    FROM ew_sums
),
bands AS (
    SELECT k, b, x, midband, sd, midband + {weight} * sd AS ub, midband - {weight} * sd AS lb,
           CASE WHEN sd > 0 THEN (x - (midband - {weight} * sd)) / (2 * {weight} * sd) END AS pct_b
    FROM ew_moments
)
