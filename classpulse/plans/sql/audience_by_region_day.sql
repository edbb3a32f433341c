-- Daily audience of each institution by the country and province of the client address.
WITH lines AS (
    SELECT dt, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
), facts AS (
    SELECT dt, value,
           CASE WHEN regexp_matches(json_extract_string(value, '$.nginx_time'), '^-?[0-9]+$')
                THEN TRY_CAST(json_extract_string(value, '$.nginx_time') AS BIGINT) END AS ms,
           COALESCE(TRY_CAST(json_extract_string(value, '$.institution_id') AS INTEGER), -1) AS institution_id,
           COALESCE(TRY_CAST(json_extract_string(value, '$.platform') AS INTEGER), -1) AS platform,
           COALESCE(TRY_CAST(json_extract_string(value, '$.play_type') AS INTEGER), -1) AS play_type,
           COALESCE(json_extract_string(value, '$.action'), '-') AS action,
           COALESCE(json_extract_string(value, '$.role'), '-') AS role,
           COALESCE(json_extract_string(value, '$.uid'), '-') AS uid,
           COALESCE(json_extract_string(value, '$.stream_id'), '-') AS stream_id,
           json_extract_string(value, '$.nginx_ip') AS ip
    FROM (SELECT * FROM lines WHERE ok)
), addresses AS (
    SELECT DISTINCT ip, string_split(ip, '.') AS p
    FROM facts
    WHERE regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
), numbers AS (
    SELECT ip, CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536 + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) AS n
    FROM addresses
    WHERE list_max(list_transform(p, lambda x: CAST(x AS INTEGER))) <= 255
), located AS (
    SELECT ip, (SELECT r.fields FROM ip_ranges r WHERE r.end_ip >= n ORDER BY r.end_ip LIMIT 1) AS fields
    FROM numbers
)
SELECT dt, institution_id,
       COALESCE(NULLIF(fields[1], ''), '-') AS country, COALESCE(NULLIF(fields[2], ''), '-') AS province,
       COUNT(DISTINCT CASE WHEN uid <> '-' THEN uid END) AS student_num,
       COUNT(CASE WHEN action = 'startplay' THEN 1 END) AS lesson_num,
       30 * COUNT(CASE WHEN action = 'heartbeat' THEN 1 END) AS listen_time
FROM facts LEFT JOIN located USING (ip)
WHERE platform IN (2, 3)
GROUP BY ALL
