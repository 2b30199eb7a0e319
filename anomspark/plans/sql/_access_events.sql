access_parts AS (
    SELECT line_id,
           coalesce(regexp_matches(line, '^((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) (?:[^ "\[]|"[^"]*"|\[[^\]]*\])* (?:[^ "\[]|"[^"]*"|\[[^\]]*\])* \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ?([+-])([0-9]{2})([0-9]{2})\] ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*(?:"[^"]*|\[[^\]]*)?)$'), false) AS m,
           regexp_extract(line, '^((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) (?:[^ "\[]|"[^"]*"|\[[^\]]*\])* (?:[^ "\[]|"[^"]*"|\[[^\]]*\])* \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ?([+-])([0-9]{2})([0-9]{2})\] ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*) ((?:[^ "\[]|"[^"]*"|\[[^\]]*\])*(?:"[^"]*|\[[^\]]*)?)$',
                          ['ip', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'sgn', 'oh', 'om', 'req', 'status', 'size', 'ref', 'agent']) AS p
    FROM access_log_lines
),
access_typed AS (
    SELECT line_id, m, p,
           coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                  lower(p.mon)), 0) AS mon_n,
           CASE WHEN regexp_full_match(p.status, '-?[0-9]+') THEN TRY_CAST(p.status AS INTEGER) END AS status,
           CASE WHEN regexp_full_match(p.size, '-?[0-9]+') THEN TRY_CAST(p.size AS BIGINT) END AS size_b
    FROM access_parts
),
access_dated AS (
    SELECT *,
           CAST(try_strptime(p.yyyy || '-' || lpad(CAST(mon_n AS VARCHAR), 2, '0') || '-' || p.dd, '%Y-%m-%d') AS DATE) AS d
    FROM access_typed
    WHERE m
),
access_events AS (
    SELECT line_id, p.ip AS ip,
           d + make_time(TRY_CAST(p.hh AS BIGINT), TRY_CAST(p.mi AS BIGINT), TRY_CAST(p.ss AS DOUBLE))
             - to_minutes((TRY_CAST(p.oh AS BIGINT) * 60 + TRY_CAST(p.om AS BIGINT))
                          * CASE WHEN p.sgn = '-' THEN -1 ELSE 1 END) AS ts,
           regexp_replace(replace(p.req, '"', ''), '\?page=[0-9]+', '', 'g') AS request,
           status,
           CAST(size_b AS DOUBLE) / 1024 / 1024 AS size_mb,
           NULLIF(replace(p.ref, '"', ''), '-') AS destination,
           replace(p.agent, '"', '') AS request_agent
    FROM access_dated
    WHERE mon_n > 0 AND d IS NOT NULL AND TRY_CAST(p.hh AS INT) <= 23 AND TRY_CAST(p.mi AS INT) <= 59
      AND TRY_CAST(p.ss AS INT) <= 59 AND status IS NOT NULL AND (p.size = '-' OR size_b IS NOT NULL)
)
