WITH
-- @include sales_long
, present AS (SELECT "column", value FROM sales_long WHERE value IS NOT NULL),
st AS (
    SELECT "column",
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM present GROUP BY "column"
),
edges AS (
    SELECT "column", list_transform(range(0, 10), lambda i: lo + CAST(i AS DOUBLE) * ((hi - lo) / 10.0)) || [hi] AS e
    FROM st
),
binned AS (
    SELECT p."column", 1 + len(list_filter(e.e[2:10], lambda x: p.value >= x)) AS bin
    FROM present p JOIN edges e ON e."column" = p."column"
),
counts AS (SELECT "column", bin, count(*) AS count FROM binned GROUP BY ALL),
grid AS (SELECT "column", e, unnest(range(1, 11)) AS bin FROM edges)
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, g.e[g.bin] AS lower, g.e[g.bin + 1] AS upper,
       coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c ON c."column" = g."column" AND c.bin = g.bin
