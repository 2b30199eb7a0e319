WITH
-- @include sales_long
,
-- @include sales_fences
, m AS (SELECT unnest([1.5, 3.0]) AS multiplier),
f AS (
    SELECT m.multiplier, q.stand_id, q."column", q1 - m.multiplier * (q3 - q1) AS lower,
           q3 + m.multiplier * (q3 - q1) AS upper
    FROM sales_q q, m
)
SELECT f.multiplier, l."column", l.stand_id, l.sale_date, l.value, f.lower, f.upper,
       CASE WHEN l.value < f.lower THEN 'lower' ELSE 'upper' END AS side
FROM sales_long l JOIN f ON f.stand_id = l.stand_id AND f."column" = l."column"
WHERE l.value < f.lower OR l.value > f.upper
