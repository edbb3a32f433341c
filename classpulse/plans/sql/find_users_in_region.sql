-- Users whose trimmed IPv4 address falls in a range whose province field contains 'Karsova'.
WITH users AS (
    SELECT user_id, regexp_replace(ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip FROM user_ips
), parsed AS (
    SELECT user_id,
           CASE WHEN regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
                     AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
                THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                     + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT)
           END AS ip_num
    FROM users
), located AS (
    SELECT user_id,
           (SELECT r.fields FROM ip_ranges r WHERE r.end_ip >= p.ip_num ORDER BY r.end_ip LIMIT 1)[2] AS region
    FROM parsed p
    WHERE ip_num IS NOT NULL
)
SELECT user_id, region FROM located WHERE strpos(region, 'Karsova') > 0
