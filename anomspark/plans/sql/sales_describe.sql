WITH
-- @include sales_long
, numeric_long AS (
    SELECT "column", value FROM sales_long
    UNION ALL SELECT 'stand_id', CAST(stand_id AS DOUBLE) FROM daily_sales
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM numeric_long GROUP BY "column"
