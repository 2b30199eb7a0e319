WITH RECURSIVE
-- @include grocery_density p=s1_ a=frozen b=grocery c=delicassen eps=0.1 min_samples=20
,
-- @include grocery_density p=s2_ a=frozen b=grocery c=delicassen eps=0.2 min_samples=20
,
-- @include grocery_density p=s3_ a=frozen b=grocery c=delicassen eps=0.7 min_samples=5
, summary AS (
    SELECT 0.1 AS eps, 20 AS min_samples, * FROM (
        SELECT count(DISTINCT label) FILTER (WHERE label >= 0) AS clusters, count(*) FILTER (WHERE point_type = 'core') AS core,
               count(*) FILTER (WHERE point_type = 'border') AS border, count(*) FILTER (WHERE point_type = 'noise') AS noise
        FROM s1_labelled)
    UNION ALL
    SELECT 0.2, 20, * FROM (
        SELECT count(DISTINCT label) FILTER (WHERE label >= 0), count(*) FILTER (WHERE point_type = 'core'),
               count(*) FILTER (WHERE point_type = 'border'), count(*) FILTER (WHERE point_type = 'noise')
        FROM s2_labelled)
    UNION ALL
    SELECT 0.7, 5, * FROM (
        SELECT count(DISTINCT label) FILTER (WHERE label >= 0), count(*) FILTER (WHERE point_type = 'core'),
               count(*) FILTER (WHERE point_type = 'border'), count(*) FILTER (WHERE point_type = 'noise')
        FROM s3_labelled)
)
SELECT CAST(eps AS DOUBLE) AS eps, CAST(min_samples AS INTEGER) AS min_samples, CAST(clusters AS BIGINT) AS clusters,
       CAST(core AS BIGINT) AS core, CAST(border AS BIGINT) AS border, CAST(noise AS BIGINT) AS noise
FROM summary
