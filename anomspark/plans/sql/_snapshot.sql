latest AS (
    SELECT parcelid, max(transactiondate) AS transactiondate FROM predictions GROUP BY parcelid
),
snapshot AS (
    SELECT p.parcelid, p.airconditioningtypeid, ac.airconditioningdesc, p.architecturalstyletypeid,
           ar.architecturalstyledesc, p.bathroomcnt, p.bedroomcnt, p.buildingclasstypeid, bc.buildingclassdesc,
           p.buildingqualitytypeid, p.decktypeid, p.calculatedfinishedsquarefeet, p.fips, p.fireplacecnt,
           p.fireplaceflag, p.garagecarcnt, p.garagetotalsqft, p.hashottuborspa, p.latitude, p.longitude,
           p.lotsizesquarefeet, p.poolcnt, p.poolsizesum, p.propertycountylandusecode, p.propertylandusetypeid,
           lu.propertylandusedesc, p.propertyzoningdesc, p.rawcensustractandblock, p.regionidcity, p.regionidcounty,
           p.regionidneighborhood, p.roomcnt, p.threequarterbathnbr, p.typeconstructiontypeid, tc.typeconstructiondesc,
           p.unitcnt, p.yearbuilt, p.numberofstories, p.structuretaxvaluedollarcnt, p.taxvaluedollarcnt,
           p.assessmentyear, p.landtaxvaluedollarcnt, p.taxamount, p.censustractandblock, s.logerror, s.transactiondate
    FROM properties p
    JOIN predictions s ON s.parcelid = p.parcelid
    JOIN latest l ON l.parcelid = s.parcelid AND l.transactiondate = s.transactiondate
    LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
    LEFT JOIN architecturalstyletype ar ON ar.architecturalstyletypeid = p.architecturalstyletypeid
    LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
    LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
    LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND s.transactiondate LIKE '2017%'
),
split_snapshot AS (
    SELECT *,
           CASE WHEN CAST(('0x' || substr(md5('713:' || CAST(parcelid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2 THEN 'test'
                WHEN CAST(('0x' || substr(md5('713:' || CAST(parcelid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.44 THEN 'validate'
                ELSE 'train' END AS split
    FROM snapshot
)
