access_base AS (
    SELECT * FROM access_events
    WHERE ts BETWEEN TIMESTAMP '2024-03-04 00:00:00' AND TIMESTAMP '2024-03-13 23:59:59'
),
access_ips AS (
    SELECT ip, count(*) / (SELECT count(*) FROM access_base) AS ip_proba FROM access_base GROUP BY ip
),
access_pairs AS (
    SELECT ip, status, count(*) / sum(count(*)) OVER (PARTITION BY ip) AS proba_status_given_ip,
           count(request) AS ip_status_count
    FROM access_base GROUP BY ip, status
),
access_scored AS (
    SELECT e.*, coalesce(i.ip_proba, 0.0) AS ip_proba, coalesce(p.proba_status_given_ip, 0.0) AS proba_status_given_ip
    FROM access_events e
    LEFT JOIN access_ips i ON i.ip = e.ip
    LEFT JOIN access_pairs p ON p.ip = e.ip AND p.status = e.status
)
