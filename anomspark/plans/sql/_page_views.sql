activity_raw AS (
    SELECT line_id,
           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l
    FROM activity_log_lines
),
activity_split AS (
    SELECT line_id, string_split_regex(l, '[ \t]') AS f FROM activity_raw
),
activity_typed AS (
    SELECT line_id, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS date,
           f[2] AS t,
           f[3] AS endpoint_raw,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS user_id,
           f[5] AS cohort_raw,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS cohort_id,
           f[6] AS source_ip
    FROM activity_split
),
page_views AS (
    SELECT line_id, date, date + CAST(t AS TIME) AS ts, NULLIF(endpoint_raw, '') AS endpoint,
           user_id, cohort_id, source_ip
    FROM activity_typed
    WHERE n = 6 AND date IS NOT NULL
      AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND user_id IS NOT NULL AND (cohort_raw = '' OR cohort_id IS NOT NULL) AND source_ip <> ''
)
