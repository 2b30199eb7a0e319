WITH q1 AS (
    SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) AS a, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS b
    FROM properties
),
step1 AS (
    SELECT p.* FROM properties p, q1
    WHERE p.calculatedfinishedsquarefeet > a - 3 * (b - a) AND p.calculatedfinishedsquarefeet < b + 3 * (b - a)
),
q2 AS (
    SELECT quantile_cont(taxamount, 0.25) AS a, quantile_cont(taxamount, 0.75) AS b FROM step1
)
SELECT parcelid, calculatedfinishedsquarefeet, taxamount FROM step1, q2
WHERE taxamount > a - 3 * (b - a) AND taxamount < b + 3 * (b - a)
