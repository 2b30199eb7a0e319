WITH RECURSIVE
-- @include grocery_density p= a=fresh b=milk c=grocery eps=0.1 min_samples=20
SELECT customer_id, label FROM labelled
