WITH
-- @include snapshot
, b AS (SELECT min(yearbuilt) AS lo, max(yearbuilt) AS hi FROM snapshot)
SELECT parcelid,
       CAST(coalesce(fips = 6037, false) AS INTEGER) AS county_la,
       CAST(coalesce(fips = 6059, false) AS INTEGER) AS county_orange,
       CAST(coalesce(yearbuilt > lo AND yearbuilt <= 1978, false) AS INTEGER) AS built_before_1978,
       CAST(coalesce(yearbuilt > 2000 AND yearbuilt <= hi, false) AS INTEGER) AS built_after_2000
FROM snapshot, b
