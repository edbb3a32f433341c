-- Access lines per landing day, host and rejection reason ('accepted' for kept lines).
WITH split AS (
    SELECT dt, host, value, list_filter(string_split(value, ' | '), lambda x, i: x <> '' OR i = len(string_split(value, ' | '))) AS f
    FROM access_log
), parts AS (
    SELECT dt, host, len(f) AS n,
           list_filter(string_split(regexp_replace(COALESCE(f[3], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '), lambda x: x <> '') AS t,
           CASE WHEN len(f) >= 6 THEN replace(f[6], ' ', '') ELSE '' END AS body
    FROM split
), fields AS (
    SELECT dt, host, n, len(t) AS nt,
           COALESCE(NULLIF(regexp_replace(COALESCE(t[1], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), '-') AS method,
           COALESCE(NULLIF(regexp_replace(COALESCE(t[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), '-') AS url,
           CASE WHEN body = '' THEN '-' ELSE body END AS body
    FROM parts
)
SELECT dt, host,
       CASE WHEN n < 3 THEN 'too_few_fields'
            WHEN nt < 2 THEN 'short_request'
            WHEN method NOT IN ('GET', 'POST') OR url = '-' THEN 'bad_method_or_url'
            WHEN method = 'POST' AND n < 6 THEN 'post_without_body'
            WHEN method = 'POST' AND body = '-' THEN 'post_empty_body'
            ELSE 'accepted'
       END AS reason,
       COUNT(*) AS lines
FROM fields
GROUP BY ALL
