WITH RECURSIVE
-- @include grocery_density p= a=frozen b=grocery c=delicassen eps=0.1 min_samples=20
SELECT customer_id, CAST(raw_a AS BIGINT) AS frozen, CAST(raw_b AS BIGINT) AS grocery,
       CAST(raw_c AS BIGINT) AS delicassen, x AS scaled_frozen, y AS scaled_grocery, z AS scaled_delicassen
FROM labelled WHERE label = -1
