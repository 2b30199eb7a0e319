WITH
-- @include snapshot
, fit AS (
    SELECT
           min(CAST(bathroomcnt AS DOUBLE)) AS mn_bathroomcnt, max(CAST(bathroomcnt AS DOUBLE)) AS mx_bathroomcnt,
           min(CAST(bedroomcnt AS DOUBLE)) AS mn_bedroomcnt, max(CAST(bedroomcnt AS DOUBLE)) AS mx_bedroomcnt,
           min(CAST(calculatedfinishedsquarefeet AS DOUBLE)) AS mn_calculatedfinishedsquarefeet, max(CAST(calculatedfinishedsquarefeet AS DOUBLE)) AS mx_calculatedfinishedsquarefeet,
           min(CAST(latitude AS DOUBLE)) AS mn_latitude, max(CAST(latitude AS DOUBLE)) AS mx_latitude,
           min(CAST(longitude AS DOUBLE)) AS mn_longitude, max(CAST(longitude AS DOUBLE)) AS mx_longitude,
           min(CAST(structuretaxvaluedollarcnt AS DOUBLE)) AS mn_structuretaxvaluedollarcnt, max(CAST(structuretaxvaluedollarcnt AS DOUBLE)) AS mx_structuretaxvaluedollarcnt,
           min(CAST(landtaxvaluedollarcnt AS DOUBLE)) AS mn_landtaxvaluedollarcnt, max(CAST(landtaxvaluedollarcnt AS DOUBLE)) AS mx_landtaxvaluedollarcnt
    FROM split_snapshot WHERE split = 'train'
)
SELECT parcelid, split,
       CASE WHEN bathroomcnt IS NULL THEN NULL WHEN mx_bathroomcnt = mn_bathroomcnt THEN 0.0 ELSE (CAST(bathroomcnt AS DOUBLE) - mn_bathroomcnt) / (mx_bathroomcnt - mn_bathroomcnt) END AS bathroomcnt_scaled,
       CASE WHEN bedroomcnt IS NULL THEN NULL WHEN mx_bedroomcnt = mn_bedroomcnt THEN 0.0 ELSE (CAST(bedroomcnt AS DOUBLE) - mn_bedroomcnt) / (mx_bedroomcnt - mn_bedroomcnt) END AS bedroomcnt_scaled,
       CASE WHEN calculatedfinishedsquarefeet IS NULL THEN NULL WHEN mx_calculatedfinishedsquarefeet = mn_calculatedfinishedsquarefeet THEN 0.0 ELSE (CAST(calculatedfinishedsquarefeet AS DOUBLE) - mn_calculatedfinishedsquarefeet) / (mx_calculatedfinishedsquarefeet - mn_calculatedfinishedsquarefeet) END AS calculatedfinishedsquarefeet_scaled,
       CASE WHEN latitude IS NULL THEN NULL WHEN mx_latitude = mn_latitude THEN 0.0 ELSE (CAST(latitude AS DOUBLE) - mn_latitude) / (mx_latitude - mn_latitude) END AS latitude_scaled,
       CASE WHEN longitude IS NULL THEN NULL WHEN mx_longitude = mn_longitude THEN 0.0 ELSE (CAST(longitude AS DOUBLE) - mn_longitude) / (mx_longitude - mn_longitude) END AS longitude_scaled,
       CASE WHEN structuretaxvaluedollarcnt IS NULL THEN NULL WHEN mx_structuretaxvaluedollarcnt = mn_structuretaxvaluedollarcnt THEN 0.0 ELSE (CAST(structuretaxvaluedollarcnt AS DOUBLE) - mn_structuretaxvaluedollarcnt) / (mx_structuretaxvaluedollarcnt - mn_structuretaxvaluedollarcnt) END AS structuretaxvaluedollarcnt_scaled,
       CASE WHEN landtaxvaluedollarcnt IS NULL THEN NULL WHEN mx_landtaxvaluedollarcnt = mn_landtaxvaluedollarcnt THEN 0.0 ELSE (CAST(landtaxvaluedollarcnt AS DOUBLE) - mn_landtaxvaluedollarcnt) / (mx_landtaxvaluedollarcnt - mn_landtaxvaluedollarcnt) END AS landtaxvaluedollarcnt_scaled
FROM split_snapshot, fit
