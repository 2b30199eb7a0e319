WITH m AS (
    SELECT 'parcelid' AS "column", count(*) FILTER (WHERE parcelid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'airconditioningtypeid' AS "column", count(*) FILTER (WHERE airconditioningtypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'architecturalstyletypeid' AS "column", count(*) FILTER (WHERE architecturalstyletypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'bathroomcnt' AS "column", count(*) FILTER (WHERE bathroomcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'bedroomcnt' AS "column", count(*) FILTER (WHERE bedroomcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'buildingclasstypeid' AS "column", count(*) FILTER (WHERE buildingclasstypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'buildingqualitytypeid' AS "column", count(*) FILTER (WHERE buildingqualitytypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'decktypeid' AS "column", count(*) FILTER (WHERE decktypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'calculatedfinishedsquarefeet' AS "column", count(*) FILTER (WHERE calculatedfinishedsquarefeet IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'fips' AS "column", count(*) FILTER (WHERE fips IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'fireplacecnt' AS "column", count(*) FILTER (WHERE fireplacecnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'fireplaceflag' AS "column", count(*) FILTER (WHERE fireplaceflag IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'garagecarcnt' AS "column", count(*) FILTER (WHERE garagecarcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'garagetotalsqft' AS "column", count(*) FILTER (WHERE garagetotalsqft IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'hashottuborspa' AS "column", count(*) FILTER (WHERE hashottuborspa IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'heatingorsystemtypeid' AS "column", count(*) FILTER (WHERE heatingorsystemtypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'latitude' AS "column", count(*) FILTER (WHERE latitude IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'longitude' AS "column", count(*) FILTER (WHERE longitude IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'lotsizesquarefeet' AS "column", count(*) FILTER (WHERE lotsizesquarefeet IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'poolcnt' AS "column", count(*) FILTER (WHERE poolcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'poolsizesum' AS "column", count(*) FILTER (WHERE poolsizesum IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'propertycountylandusecode' AS "column", count(*) FILTER (WHERE propertycountylandusecode IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'propertylandusetypeid' AS "column", count(*) FILTER (WHERE propertylandusetypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'propertyzoningdesc' AS "column", count(*) FILTER (WHERE propertyzoningdesc IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'rawcensustractandblock' AS "column", count(*) FILTER (WHERE rawcensustractandblock IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'regionidcity' AS "column", count(*) FILTER (WHERE regionidcity IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'regionidcounty' AS "column", count(*) FILTER (WHERE regionidcounty IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'regionidneighborhood' AS "column", count(*) FILTER (WHERE regionidneighborhood IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'roomcnt' AS "column", count(*) FILTER (WHERE roomcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'storytypeid' AS "column", count(*) FILTER (WHERE storytypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'threequarterbathnbr' AS "column", count(*) FILTER (WHERE threequarterbathnbr IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'typeconstructiontypeid' AS "column", count(*) FILTER (WHERE typeconstructiontypeid IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'unitcnt' AS "column", count(*) FILTER (WHERE unitcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'yearbuilt' AS "column", count(*) FILTER (WHERE yearbuilt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'numberofstories' AS "column", count(*) FILTER (WHERE numberofstories IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'structuretaxvaluedollarcnt' AS "column", count(*) FILTER (WHERE structuretaxvaluedollarcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'taxvaluedollarcnt' AS "column", count(*) FILTER (WHERE taxvaluedollarcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'assessmentyear' AS "column", count(*) FILTER (WHERE assessmentyear IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'landtaxvaluedollarcnt' AS "column", count(*) FILTER (WHERE landtaxvaluedollarcnt IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'taxamount' AS "column", count(*) FILTER (WHERE taxamount IS NULL) AS missing FROM properties
    UNION ALL
    SELECT 'censustractandblock' AS "column", count(*) FILTER (WHERE censustractandblock IS NULL) AS missing FROM properties
)
SELECT "column", missing, round_even(CAST(missing AS DOUBLE) / (SELECT count(*) FROM properties) * 100.0 * 10.0, 0) / 10.0 AS pct_missing
FROM m WHERE missing > 0
