-- Each distinct client address of decoded events with the directory range holding it.
WITH lines AS (
    SELECT value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
), ips AS (
    SELECT DISTINCT json_extract_string(value, '$.nginx_ip') AS ip
    FROM (SELECT * FROM lines WHERE ok)
    WHERE json_extract_string(value, '$.nginx_ip') IS NOT NULL
), parsed AS (
    SELECT ip,
           CASE WHEN regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
                     AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
                THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                     + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT)
           END AS ip_num
    FROM ips
)
SELECT p.ip, p.ip_num,
       (SELECT r.fields FROM ip_ranges r WHERE r.end_ip >= p.ip_num ORDER BY r.end_ip LIMIT 1) AS fields
FROM parsed p
