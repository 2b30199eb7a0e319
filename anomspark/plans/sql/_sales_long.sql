sales_long AS (
    SELECT stand_id, sale_date, 'temperature' AS "column", CAST(temperature AS DOUBLE) AS value FROM daily_sales
    UNION ALL SELECT stand_id, sale_date, 'rainfall', CAST(rainfall AS DOUBLE) FROM daily_sales
    UNION ALL SELECT stand_id, sale_date, 'flyers', CAST(flyers AS DOUBLE) FROM daily_sales
    UNION ALL SELECT stand_id, sale_date, 'price', CAST(price AS DOUBLE) FROM daily_sales
    UNION ALL SELECT stand_id, sale_date, 'sales', CAST(sales AS DOUBLE) FROM daily_sales
)
