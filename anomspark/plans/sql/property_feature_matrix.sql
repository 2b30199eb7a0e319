WITH
-- @include snapshot
, numbers AS (
    UNPIVOT (SELECT parcelid, split, row_number() OVER () AS id, CAST(bathroomcnt AS DOUBLE) AS bathroomcnt,
                    CAST(bedroomcnt AS DOUBLE) AS bedroomcnt, CAST(calculatedfinishedsquarefeet AS DOUBLE) AS calculatedfinishedsquarefeet,
                    CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
                    CAST(structuretaxvaluedollarcnt AS DOUBLE) AS structuretaxvaluedollarcnt,
                    CAST(landtaxvaluedollarcnt AS DOUBLE) AS landtaxvaluedollarcnt FROM split_snapshot)
    ON COLUMNS(* EXCLUDE (parcelid, split, id)) INTO NAME feature VALUE x
),
every AS (
    SELECT s.parcelid, s.split, s.id, f.feature, n.x
    FROM (SELECT DISTINCT parcelid, split, id FROM (SELECT parcelid, split, row_number() OVER () AS id FROM split_snapshot)) s
    CROSS JOIN (SELECT unnest(['bathroomcnt', 'bedroomcnt', 'calculatedfinishedsquarefeet', 'latitude', 'longitude',
                               'structuretaxvaluedollarcnt', 'landtaxvaluedollarcnt']) AS feature) f
    LEFT JOIN numbers n ON n.id = s.id AND n.feature = f.feature
),
fit AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0.0 ELSE stddev_pop(x) END AS std
    FROM numbers WHERE split = 'train' GROUP BY feature
),
held AS (
    SELECT parcelid, split, 'propertylandusedesc' AS "column", propertylandusedesc AS own FROM split_snapshot
    UNION ALL SELECT parcelid, split, 'airconditioningdesc', airconditioningdesc FROM split_snapshot
),
levels AS (SELECT DISTINCT "column", own AS level FROM held WHERE split = 'train' AND own IS NOT NULL)
SELECT parcelid, split, feature, CASE WHEN x IS NULL THEN NULL WHEN std = 0 THEN 0.0 ELSE (x - mean) / std END AS value
FROM every LEFT JOIN fit USING (feature)
UNION ALL
SELECT parcelid, split, h."column" || '=' || level, CASE WHEN own = level THEN 1.0 ELSE 0.0 END
FROM held h JOIN levels l ON l."column" = h."column"
