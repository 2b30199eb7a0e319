sales_q AS (
    SELECT stand_id, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM sales_long WHERE value IS NOT NULL GROUP BY stand_id, "column"
)
