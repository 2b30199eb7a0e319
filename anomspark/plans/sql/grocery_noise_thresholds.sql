WITH
-- @include scaled_spend a=frozen b=grocery c=delicassen
, away AS (
    SELECT p.customer_id AS p, q.customer_id AS q,
           sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) + (p.z - q.z) * (p.z - q.z)) AS d
    FROM pts p, pts q
),
core AS (
    SELECT p, CASE WHEN count(*) >= 20 THEN list_sort(list(d))[20] END AS core_distance FROM away GROUP BY p
)
SELECT a.p AS customer_id, any_value(own.core_distance) AS core_distance,
       min(CASE WHEN c.core_distance IS NOT NULL THEN greatest(a.d, c.core_distance) END) AS noise_below
FROM away a JOIN core c ON c.p = a.q JOIN core own ON own.p = a.p
GROUP BY a.p
