{p}pts_raw AS (
    SELECT customer_id, CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b, CAST({c} AS DOUBLE) AS c
    FROM grocery_customers WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND {c} IS NOT NULL
),
{p}pts AS (
    SELECT customer_id, a AS raw_a, b AS raw_b, c AS raw_c,
           CASE WHEN max(a) OVER () = min(a) OVER () THEN 0.0 ELSE (a - min(a) OVER ()) / (max(a) OVER () - min(a) OVER ()) END AS x,
           CASE WHEN max(b) OVER () = min(b) OVER () THEN 0.0 ELSE (b - min(b) OVER ()) / (max(b) OVER () - min(b) OVER ()) END AS y,
           CASE WHEN max(c) OVER () = min(c) OVER () THEN 0.0 ELSE (c - min(c) OVER ()) / (max(c) OVER () - min(c) OVER ()) END AS z
    FROM {p}pts_raw
),
{p}nb AS (
    SELECT p.customer_id AS p, q.customer_id AS q
    FROM {p}pts p JOIN {p}pts q
      ON (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) + (p.z - q.z) * (p.z - q.z) <= {eps} * {eps}
),
{p}cnt AS (SELECT p, count(*) AS neighbours FROM {p}nb GROUP BY p),
{p}core AS (SELECT p AS id FROM {p}cnt WHERE neighbours >= {min_samples}),
{p}core_edges AS (
    SELECT {p}nb.p AS a, {p}nb.q AS b FROM {p}nb JOIN {p}core c1 ON c1.id = {p}nb.p JOIN {p}core c2 ON c2.id = {p}nb.q
),
{p}cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM {p}core
    UNION
    SELECT e.a, min(r.comp) FROM {p}cc r JOIN {p}core_edges e ON e.b = r.id JOIN recurring.{p}cc cur ON cur.id = e.a
    GROUP BY e.a, cur.comp HAVING min(r.comp) < cur.comp
),
{p}clusters AS (
    SELECT id, CAST(dense_rank() OVER (ORDER BY comp) - 1 AS INTEGER) AS cluster FROM {p}cc
),
{p}border AS (
    SELECT {p}nb.p AS id, min(cl.cluster) AS cluster
    FROM {p}nb JOIN {p}clusters cl ON cl.id = {p}nb.q
    WHERE {p}nb.p NOT IN (SELECT id FROM {p}core)
    GROUP BY {p}nb.p
),
{p}labelled AS (
    SELECT p.customer_id, p.raw_a, p.raw_b, p.raw_c, p.x, p.y, p.z, n.neighbours,
           CASE WHEN cl.id IS NOT NULL THEN 'core' WHEN bo.id IS NOT NULL THEN 'border' ELSE 'noise' END AS point_type,
           CAST(coalesce(cl.cluster, bo.cluster, -1) AS INTEGER) AS label
    FROM {p}pts p JOIN {p}cnt n ON n.p = p.customer_id
    LEFT JOIN {p}clusters cl ON cl.id = p.customer_id
    LEFT JOIN {p}border bo ON bo.id = p.customer_id
)
