WITH long AS (
    SELECT 'parcelid' AS "column", CAST(parcelid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'airconditioningtypeid' AS "column", CAST(airconditioningtypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'architecturalstyletypeid' AS "column", CAST(architecturalstyletypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'bathroomcnt' AS "column", CAST(bathroomcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'bedroomcnt' AS "column", CAST(bedroomcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'buildingclasstypeid' AS "column", CAST(buildingclasstypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'buildingqualitytypeid' AS "column", CAST(buildingqualitytypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'decktypeid' AS "column", CAST(decktypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'calculatedfinishedsquarefeet' AS "column", CAST(calculatedfinishedsquarefeet AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'fips' AS "column", CAST(fips AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'fireplacecnt' AS "column", CAST(fireplacecnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'fireplaceflag' AS "column", CAST(fireplaceflag AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'garagecarcnt' AS "column", CAST(garagecarcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'garagetotalsqft' AS "column", CAST(garagetotalsqft AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'hashottuborspa' AS "column", CAST(hashottuborspa AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'heatingorsystemtypeid' AS "column", CAST(heatingorsystemtypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'latitude' AS "column", CAST(latitude AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'longitude' AS "column", CAST(longitude AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'lotsizesquarefeet' AS "column", CAST(lotsizesquarefeet AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'poolcnt' AS "column", CAST(poolcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'poolsizesum' AS "column", CAST(poolsizesum AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'propertylandusetypeid' AS "column", CAST(propertylandusetypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'rawcensustractandblock' AS "column", CAST(rawcensustractandblock AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'regionidcity' AS "column", CAST(regionidcity AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'regionidcounty' AS "column", CAST(regionidcounty AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'regionidneighborhood' AS "column", CAST(regionidneighborhood AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'roomcnt' AS "column", CAST(roomcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'storytypeid' AS "column", CAST(storytypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'threequarterbathnbr' AS "column", CAST(threequarterbathnbr AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'typeconstructiontypeid' AS "column", CAST(typeconstructiontypeid AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'unitcnt' AS "column", CAST(unitcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'yearbuilt' AS "column", CAST(yearbuilt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'numberofstories' AS "column", CAST(numberofstories AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'structuretaxvaluedollarcnt' AS "column", CAST(structuretaxvaluedollarcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'taxvaluedollarcnt' AS "column", CAST(taxvaluedollarcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'assessmentyear' AS "column", CAST(assessmentyear AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'landtaxvaluedollarcnt' AS "column", CAST(landtaxvaluedollarcnt AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'taxamount' AS "column", CAST(taxamount AS DOUBLE) AS value FROM properties
    UNION ALL
    SELECT 'censustractandblock' AS "column", CAST(censustractandblock AS DOUBLE) AS value FROM properties
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY "column"
