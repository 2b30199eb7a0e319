WITH
-- @include snapshot
, sold AS (
    SELECT 'value' AS "view", row_number() OVER () AS id, CAST(calculatedfinishedsquarefeet AS DOUBLE) AS a,
           CAST(lotsizesquarefeet AS DOUBLE) AS b, CAST(taxvaluedollarcnt AS DOUBLE) AS c, s.*
    FROM snapshot s
    WHERE calculatedfinishedsquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
    UNION ALL
    SELECT 'rooms', row_number() OVER (), CAST(bedroomcnt AS DOUBLE), CAST(calculatedfinishedsquarefeet AS DOUBLE), 0.0, s.*
    FROM snapshot s
    WHERE bedroomcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL AND logerror IS NOT NULL
      AND (unitcnt = 1 OR unitcnt IS NULL)
      AND propertylandusedesc IN ('Single Family Residential', 'Townhouse', 'Mobile Home',
                                  'Manufactured, Modular, Prefabricated Homes')
),
ends AS (
    SELECT "view", min(a) AS a0, max(a) - min(a) AS a1, min(b) AS b0, max(b) - min(b) AS b1, min(c) AS c0, max(c) - min(c) AS c1
    FROM sold GROUP BY "view"
),
pts AS (
    SELECT "view", id, CASE WHEN a1 = 0 THEN 0.0 ELSE (a - a0) / a1 END AS x, CASE WHEN b1 = 0 THEN 0.0 ELSE (b - b0) / b1 END AS y,
           CASE WHEN c1 = 0 THEN 0.0 ELSE (c - c0) / c1 END AS z
    FROM sold JOIN ends USING ("view")
),
near AS (
    SELECT p."view", p.id AS p, q.id AS q FROM pts p JOIN pts q ON p."view" = q."view"
     AND (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) + (p.z - q.z) * (p.z - q.z) <= (0.1 + 1e-9) * (0.1 + 1e-9)
),
core AS (SELECT "view", p FROM near GROUP BY "view", p HAVING count(*) >= 20),
reached AS (SELECT DISTINCT n."view", n.p FROM near n JOIN core c ON c."view" = n."view" AND c.p = n.q)
SELECT s."view", parcelid, transactiondate, logerror, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet,
       taxvaluedollarcnt
FROM sold s WHERE NOT EXISTS (SELECT 1 FROM reached r WHERE r."view" = s."view" AND r.p = s.id)
