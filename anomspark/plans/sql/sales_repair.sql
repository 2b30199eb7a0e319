WITH q AS (
    SELECT stand_id, quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
    FROM daily_sales WHERE temperature IS NOT NULL GROUP BY stand_id
),
marked AS (
    SELECT d.*, coalesce(d.temperature IS NOT NULL AND (d.temperature < q.q1 - 3 * (q.q3 - q.q1)
                                                        OR d.temperature > q.q3 + 3 * (q.q3 - q.q1)), false) AS bad
    FROM daily_sales d LEFT JOIN q ON q.stand_id = d.stand_id
),
good_days AS (
    SELECT stand_id, sale_date, max(CASE WHEN NOT bad THEN temperature END) AS good FROM marked GROUP BY ALL
),
prev AS (
    SELECT m.*, (SELECT g.good FROM good_days g
                 WHERE g.stand_id = m.stand_id AND g.sale_date < m.sale_date AND g.good IS NOT NULL
                 ORDER BY g.sale_date DESC LIMIT 1) AS prev_good
    FROM marked m
)
SELECT stand_id, sale_date, day_name, CASE WHEN bad THEN prev_good ELSE temperature END AS temperature,
       rainfall, abs(flyers) AS flyers, price, sales
FROM prev
