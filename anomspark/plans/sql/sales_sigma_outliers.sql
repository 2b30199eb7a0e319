WITH
-- @include sales_z
, long AS (
    SELECT stand_id, sale_date, 'temperature' AS "column", CAST(temperature AS DOUBLE) AS value, z_score_temperature AS z FROM sales_z
    UNION ALL SELECT stand_id, sale_date, 'rainfall', CAST(rainfall AS DOUBLE), z_score_rainfall FROM sales_z
    UNION ALL SELECT stand_id, sale_date, 'flyers', CAST(flyers AS DOUBLE), z_score_flyers FROM sales_z
    UNION ALL SELECT stand_id, sale_date, 'sales', CAST(sales AS DOUBLE), z_score_sales FROM sales_z
),
ks AS (SELECT unnest([2, 3]) AS k)
SELECT CAST(ks.k AS INTEGER) AS k, l."column", l.stand_id, l.sale_date, l.value, l.z
FROM long l, ks WHERE abs(l.z) > ks.k
