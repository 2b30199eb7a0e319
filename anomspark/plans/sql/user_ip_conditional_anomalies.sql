WITH
-- @include page_views
, base AS (
    SELECT * FROM page_views WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
),
users AS (
    SELECT user_id, count(*) / (SELECT count(*) FROM base) AS user_proba FROM base GROUP BY user_id
),
pairs AS (
    SELECT user_id, source_ip,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS proba_ip_given_user
    FROM base GROUP BY user_id, source_ip
),
scored AS (
    SELECT v.line_id, v.user_id, v.date, v.source_ip, coalesce(u.user_proba, 0.0) AS user_proba,
           coalesce(p.proba_ip_given_user, 0.0) AS proba_ip_given_user
    FROM page_views v
    LEFT JOIN users u ON u.user_id = v.user_id
    LEFT JOIN pairs p ON p.user_id = v.user_id AND p.source_ip = v.source_ip
)
SELECT * FROM scored WHERE user_proba < 0.2 AND proba_ip_given_user < 0.2
