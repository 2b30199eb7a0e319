WITH r AS (
    SELECT CAST(parcelid IS NULL AS INTEGER) + CAST(airconditioningtypeid IS NULL AS INTEGER) + CAST(architecturalstyletypeid IS NULL AS INTEGER) + CAST(bathroomcnt IS NULL AS INTEGER) + CAST(bedroomcnt IS NULL AS INTEGER) + CAST(buildingclasstypeid IS NULL AS INTEGER) + CAST(buildingqualitytypeid IS NULL AS INTEGER) + CAST(decktypeid IS NULL AS INTEGER) + CAST(calculatedfinishedsquarefeet IS NULL AS INTEGER) + CAST(fips IS NULL AS INTEGER) + CAST(fireplacecnt IS NULL AS INTEGER) + CAST(fireplaceflag IS NULL AS INTEGER) + CAST(garagecarcnt IS NULL AS INTEGER) + CAST(garagetotalsqft IS NULL AS INTEGER) + CAST(hashottuborspa IS NULL AS INTEGER) + CAST(heatingorsystemtypeid IS NULL AS INTEGER) + CAST(latitude IS NULL AS INTEGER) + CAST(longitude IS NULL AS INTEGER) + CAST(lotsizesquarefeet IS NULL AS INTEGER) + CAST(poolcnt IS NULL AS INTEGER) + CAST(poolsizesum IS NULL AS INTEGER) + CAST(propertycountylandusecode IS NULL AS INTEGER) + CAST(propertylandusetypeid IS NULL AS INTEGER) + CAST(propertyzoningdesc IS NULL AS INTEGER) + CAST(rawcensustractandblock IS NULL AS INTEGER) + CAST(regionidcity IS NULL AS INTEGER) + CAST(regionidcounty IS NULL AS INTEGER) + CAST(regionidneighborhood IS NULL AS INTEGER) + CAST(roomcnt IS NULL AS INTEGER) + CAST(storytypeid IS NULL AS INTEGER) + CAST(threequarterbathnbr IS NULL AS INTEGER) + CAST(typeconstructiontypeid IS NULL AS INTEGER) + CAST(unitcnt IS NULL AS INTEGER) + CAST(yearbuilt IS NULL AS INTEGER) + CAST(numberofstories IS NULL AS INTEGER) + CAST(structuretaxvaluedollarcnt IS NULL AS INTEGER) + CAST(taxvaluedollarcnt IS NULL AS INTEGER) + CAST(assessmentyear IS NULL AS INTEGER) + CAST(landtaxvaluedollarcnt IS NULL AS INTEGER) + CAST(taxamount IS NULL AS INTEGER) + CAST(censustractandblock IS NULL AS INTEGER) AS n
    FROM properties
)
SELECT CAST(n AS INTEGER) AS num_cols_missing, round_even(CAST(n AS DOUBLE) / 41.0 * 100.0 * 100.0, 0) / 100.0 AS pct_cols_missing,
       count(*) AS num_rows
FROM r GROUP BY n
