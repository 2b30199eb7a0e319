pts AS (
    SELECT customer_id,
           CASE WHEN max({a}) OVER () = min({a}) OVER () THEN 0.0 ELSE CAST({a} - min({a}) OVER () AS DOUBLE) / (max({a}) OVER () - min({a}) OVER ()) END AS x,
           CASE WHEN max({b}) OVER () = min({b}) OVER () THEN 0.0 ELSE CAST({b} - min({b}) OVER () AS DOUBLE) / (max({b}) OVER () - min({b}) OVER ()) END AS y,
           CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 ELSE CAST({c} - min({c}) OVER () AS DOUBLE) / (max({c}) OVER () - min({c}) OVER ()) END AS z
    FROM grocery_customers WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND {c} IS NOT NULL
)
