WITH info AS (
    SELECT 1 AS position, 'parcelid' AS "column", 'bigint' AS data_type, count(parcelid) AS non_null FROM properties
    UNION ALL
    SELECT 2 AS position, 'airconditioningtypeid' AS "column", 'int' AS data_type, count(airconditioningtypeid) AS non_null FROM properties
    UNION ALL
    SELECT 3 AS position, 'architecturalstyletypeid' AS "column", 'int' AS data_type, count(architecturalstyletypeid) AS non_null FROM properties
    UNION ALL
    SELECT 4 AS position, 'bathroomcnt' AS "column", 'double' AS data_type, count(bathroomcnt) AS non_null FROM properties
    UNION ALL
    SELECT 5 AS position, 'bedroomcnt' AS "column", 'int' AS data_type, count(bedroomcnt) AS non_null FROM properties
    UNION ALL
    SELECT 6 AS position, 'buildingclasstypeid' AS "column", 'int' AS data_type, count(buildingclasstypeid) AS non_null FROM properties
    UNION ALL
    SELECT 7 AS position, 'buildingqualitytypeid' AS "column", 'int' AS data_type, count(buildingqualitytypeid) AS non_null FROM properties
    UNION ALL
    SELECT 8 AS position, 'decktypeid' AS "column", 'int' AS data_type, count(decktypeid) AS non_null FROM properties
    UNION ALL
    SELECT 9 AS position, 'calculatedfinishedsquarefeet' AS "column", 'double' AS data_type, count(calculatedfinishedsquarefeet) AS non_null FROM properties
    UNION ALL
    SELECT 10 AS position, 'fips' AS "column", 'int' AS data_type, count(fips) AS non_null FROM properties
    UNION ALL
    SELECT 11 AS position, 'fireplacecnt' AS "column", 'int' AS data_type, count(fireplacecnt) AS non_null FROM properties
    UNION ALL
    SELECT 12 AS position, 'fireplaceflag' AS "column", 'int' AS data_type, count(fireplaceflag) AS non_null FROM properties
    UNION ALL
    SELECT 13 AS position, 'garagecarcnt' AS "column", 'int' AS data_type, count(garagecarcnt) AS non_null FROM properties
    UNION ALL
    SELECT 14 AS position, 'garagetotalsqft' AS "column", 'double' AS data_type, count(garagetotalsqft) AS non_null FROM properties
    UNION ALL
    SELECT 15 AS position, 'hashottuborspa' AS "column", 'int' AS data_type, count(hashottuborspa) AS non_null FROM properties
    UNION ALL
    SELECT 16 AS position, 'heatingorsystemtypeid' AS "column", 'int' AS data_type, count(heatingorsystemtypeid) AS non_null FROM properties
    UNION ALL
    SELECT 17 AS position, 'latitude' AS "column", 'double' AS data_type, count(latitude) AS non_null FROM properties
    UNION ALL
    SELECT 18 AS position, 'longitude' AS "column", 'double' AS data_type, count(longitude) AS non_null FROM properties
    UNION ALL
    SELECT 19 AS position, 'lotsizesquarefeet' AS "column", 'double' AS data_type, count(lotsizesquarefeet) AS non_null FROM properties
    UNION ALL
    SELECT 20 AS position, 'poolcnt' AS "column", 'int' AS data_type, count(poolcnt) AS non_null FROM properties
    UNION ALL
    SELECT 21 AS position, 'poolsizesum' AS "column", 'double' AS data_type, count(poolsizesum) AS non_null FROM properties
    UNION ALL
    SELECT 22 AS position, 'propertycountylandusecode' AS "column", 'string' AS data_type, count(propertycountylandusecode) AS non_null FROM properties
    UNION ALL
    SELECT 23 AS position, 'propertylandusetypeid' AS "column", 'int' AS data_type, count(propertylandusetypeid) AS non_null FROM properties
    UNION ALL
    SELECT 24 AS position, 'propertyzoningdesc' AS "column", 'string' AS data_type, count(propertyzoningdesc) AS non_null FROM properties
    UNION ALL
    SELECT 25 AS position, 'rawcensustractandblock' AS "column", 'double' AS data_type, count(rawcensustractandblock) AS non_null FROM properties
    UNION ALL
    SELECT 26 AS position, 'regionidcity' AS "column", 'int' AS data_type, count(regionidcity) AS non_null FROM properties
    UNION ALL
    SELECT 27 AS position, 'regionidcounty' AS "column", 'int' AS data_type, count(regionidcounty) AS non_null FROM properties
    UNION ALL
    SELECT 28 AS position, 'regionidneighborhood' AS "column", 'int' AS data_type, count(regionidneighborhood) AS non_null FROM properties
    UNION ALL
    SELECT 29 AS position, 'roomcnt' AS "column", 'int' AS data_type, count(roomcnt) AS non_null FROM properties
    UNION ALL
    SELECT 30 AS position, 'storytypeid' AS "column", 'int' AS data_type, count(storytypeid) AS non_null FROM properties
    UNION ALL
    SELECT 31 AS position, 'threequarterbathnbr' AS "column", 'int' AS data_type, count(threequarterbathnbr) AS non_null FROM properties
    UNION ALL
    SELECT 32 AS position, 'typeconstructiontypeid' AS "column", 'int' AS data_type, count(typeconstructiontypeid) AS non_null FROM properties
    UNION ALL
    SELECT 33 AS position, 'unitcnt' AS "column", 'int' AS data_type, count(unitcnt) AS non_null FROM properties
    UNION ALL
    SELECT 34 AS position, 'yearbuilt' AS "column", 'int' AS data_type, count(yearbuilt) AS non_null FROM properties
    UNION ALL
    SELECT 35 AS position, 'numberofstories' AS "column", 'int' AS data_type, count(numberofstories) AS non_null FROM properties
    UNION ALL
    SELECT 36 AS position, 'structuretaxvaluedollarcnt' AS "column", 'double' AS data_type, count(structuretaxvaluedollarcnt) AS non_null FROM properties
    UNION ALL
    SELECT 37 AS position, 'taxvaluedollarcnt' AS "column", 'double' AS data_type, count(taxvaluedollarcnt) AS non_null FROM properties
    UNION ALL
    SELECT 38 AS position, 'assessmentyear' AS "column", 'int' AS data_type, count(assessmentyear) AS non_null FROM properties
    UNION ALL
    SELECT 39 AS position, 'landtaxvaluedollarcnt' AS "column", 'double' AS data_type, count(landtaxvaluedollarcnt) AS non_null FROM properties
    UNION ALL
    SELECT 40 AS position, 'taxamount' AS "column", 'double' AS data_type, count(taxamount) AS non_null FROM properties
    UNION ALL
    SELECT 41 AS position, 'censustractandblock' AS "column", 'double' AS data_type, count(censustractandblock) AS non_null FROM properties
)
SELECT CAST(position AS INTEGER) AS position, "column", data_type, (SELECT count(*) FROM properties) AS rows, non_null
FROM info
