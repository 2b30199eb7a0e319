WITH
-- @include sales_long
, monthly AS (
    SELECT CAST(month(sale_date) AS INTEGER) AS month_number, monthname(sale_date) AS month, "column", value
    FROM sales_long WHERE value IS NOT NULL
),
boxes AS (
    SELECT month_number, month, "column", quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75
    FROM monthly GROUP BY ALL
),
marked AS (
    SELECT *, value < q25 - 1.5 * (q75 - q25) - 1e-9 AS low, value > q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM monthly JOIN boxes USING (month_number, month, "column")
)
SELECT month_number, month, "column", count(*) AS count, q25, q50, q75, min(value) FILTER (NOT low AND NOT high) AS whisker_low,
       max(value) FILTER (NOT low AND NOT high) AS whisker_high, count(*) FILTER (low) AS low_outliers,
       count(*) FILTER (high) AS high_outliers
FROM marked GROUP BY month_number, month, "column", q25, q50, q75
