sales_stats AS (
    SELECT stand_id,
           avg(CAST(temperature AS DOUBLE)) AS m_t, stddev_samp(CAST(temperature AS DOUBLE)) AS s_t,
           avg(CAST(rainfall AS DOUBLE)) AS m_r, stddev_samp(CAST(rainfall AS DOUBLE)) AS s_r,
           avg(CAST(flyers AS DOUBLE)) AS m_f, stddev_samp(CAST(flyers AS DOUBLE)) AS s_f,
           avg(CAST(sales AS DOUBLE)) AS m_s, stddev_samp(CAST(sales AS DOUBLE)) AS s_s
    FROM daily_sales GROUP BY stand_id
),
sales_z AS (
    SELECT d.*,
           CASE WHEN s_t <> 0 THEN (temperature - m_t) / s_t END AS z_score_temperature,
           CASE WHEN s_r <> 0 THEN (rainfall - m_r) / s_r END AS z_score_rainfall,
           CASE WHEN s_f <> 0 THEN (flyers - m_f) / s_f END AS z_score_flyers,
           CASE WHEN s_s <> 0 THEN (sales - m_s) / s_s END AS z_score_sales
    FROM daily_sales d JOIN sales_stats s ON s.stand_id = d.stand_id
)
