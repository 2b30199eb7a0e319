WITH
-- @include sales_long
,
-- @include sales_fences
SELECT stand_id, "column", q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM sales_q
