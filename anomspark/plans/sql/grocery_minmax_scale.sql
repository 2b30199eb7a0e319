WITH s AS (
    SELECT min(fresh) AS a0, max(fresh) AS b0, min(milk) AS a1, max(milk) AS b1, min(grocery) AS a2, max(grocery) AS b2,
           min(frozen) AS a3, max(frozen) AS b3, min(detergents_paper) AS a4, max(detergents_paper) AS b4,
           min(delicassen) AS a5, max(delicassen) AS b5
    FROM grocery_customers
)
SELECT customer_id,
       CASE WHEN fresh IS NULL THEN NULL WHEN a0 = b0 THEN 0.0 ELSE (CAST(fresh AS DOUBLE) - a0) / (CAST(b0 AS DOUBLE) - a0) END AS scaled_fresh,
       CASE WHEN milk IS NULL THEN NULL WHEN a1 = b1 THEN 0.0 ELSE (CAST(milk AS DOUBLE) - a1) / (CAST(b1 AS DOUBLE) - a1) END AS scaled_milk,
       CASE WHEN grocery IS NULL THEN NULL WHEN a2 = b2 THEN 0.0 ELSE (CAST(grocery AS DOUBLE) - a2) / (CAST(b2 AS DOUBLE) - a2) END AS scaled_grocery,
       CASE WHEN frozen IS NULL THEN NULL WHEN a3 = b3 THEN 0.0 ELSE (CAST(frozen AS DOUBLE) - a3) / (CAST(b3 AS DOUBLE) - a3) END AS scaled_frozen,
       CASE WHEN detergents_paper IS NULL THEN NULL WHEN a4 = b4 THEN 0.0 ELSE (CAST(detergents_paper AS DOUBLE) - a4) / (CAST(b4 AS DOUBLE) - a4) END AS scaled_detergents_paper,
       CASE WHEN delicassen IS NULL THEN NULL WHEN a5 = b5 THEN 0.0 ELSE (CAST(delicassen AS DOUBLE) - a5) / (CAST(b5 AS DOUBLE) - a5) END AS scaled_delicassen
FROM grocery_customers, s
