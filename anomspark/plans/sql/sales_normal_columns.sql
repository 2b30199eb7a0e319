WITH
-- @include sales_long
, means AS (
    SELECT stand_id, "column", avg(value) AS mean, count(value) AS n, min(value) = max(value) AS constant
    FROM sales_long GROUP BY ALL HAVING count(value) > 0
),
moments AS (
    SELECT stand_id, "column", any_value(n) AS n, any_value(constant) AS constant, avg(pow(value - mean, 2)) AS m2,
           avg(pow(value - mean, 3)) AS m3, avg(pow(value - mean, 4)) AS m4
    FROM sales_long JOIN means USING (stand_id, "column") WHERE value IS NOT NULL GROUP BY stand_id, "column"
),
shape AS (
    SELECT stand_id, "column", n, CASE WHEN NOT constant THEN m3 / pow(m2, 1.5) END AS skewness,
           CASE WHEN NOT constant THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis
    FROM moments
)
SELECT *, n / 6.0 * (skewness * skewness + excess_kurtosis * excess_kurtosis / 4) AS jarque_bera,
       coalesce(n / 6.0 * (skewness * skewness + excess_kurtosis * excess_kurtosis / 4) < 5.991, false) AS is_normal
FROM shape
