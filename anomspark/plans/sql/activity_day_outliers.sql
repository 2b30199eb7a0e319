WITH RECURSIVE
-- @include page_views
, days AS (
    SELECT date, count(endpoint) AS pages_accessed, count(DISTINCT user_id) AS users, count(DISTINCT source_ip) AS ips
    FROM page_views GROUP BY date
),
pts AS (
    SELECT date, pages_accessed, users, ips,
           CASE WHEN max(pages_accessed) OVER () = min(pages_accessed) OVER () THEN 0.0
                ELSE (pages_accessed - min(pages_accessed) OVER ()) / (max(pages_accessed) OVER () - min(pages_accessed) OVER ()) END AS x,
           CASE WHEN max(users) OVER () = min(users) OVER () THEN 0.0
                ELSE (users - min(users) OVER ()) / (max(users) OVER () - min(users) OVER ()) END AS y,
           CASE WHEN max(ips) OVER () = min(ips) OVER () THEN 0.0
                ELSE (ips - min(ips) OVER ()) / (max(ips) OVER () - min(ips) OVER ()) END AS z
    FROM days
),
nb AS (
    SELECT p.date AS p, q.date AS q FROM pts p JOIN pts q
      ON (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) + (p.z - q.z) * (p.z - q.z) <= 0.1 * 0.1
),
cnt AS (SELECT p, count(*) AS n FROM nb GROUP BY p),
core AS (SELECT p AS id FROM cnt WHERE n >= 20),
core_edges AS (SELECT nb.p AS a, nb.q AS b FROM nb JOIN core c1 ON c1.id = nb.p JOIN core c2 ON c2.id = nb.q),
cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM core
    UNION
    SELECT e.a, min(r.comp) FROM cc r JOIN core_edges e ON e.b = r.id JOIN recurring.cc cur ON cur.id = e.a
    GROUP BY e.a, cur.comp HAVING min(r.comp) < cur.comp
),
clusters AS (SELECT id, CAST(dense_rank() OVER (ORDER BY comp) - 1 AS INTEGER) AS cluster FROM cc),
border AS (
    SELECT nb.p AS id, min(cl.cluster) AS cluster FROM nb JOIN clusters cl ON cl.id = nb.q
    WHERE nb.p NOT IN (SELECT id FROM core) GROUP BY nb.p
)
SELECT p.date, p.pages_accessed, p.users, p.ips, p.x AS scaled_pages_accessed, p.y AS scaled_users,
       p.z AS scaled_ips, CAST(coalesce(cl.cluster, bo.cluster, -1) AS INTEGER) AS label
FROM pts p LEFT JOIN clusters cl ON cl.id = p.date LEFT JOIN border bo ON bo.id = p.date
