-- Every distinct decoded line as a typed event, with its own date and the day it first landed.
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
), timed AS (
    SELECT *, to_timestamp((CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN ms ELSE 1000 END) / 1000.0) AS event_time
    FROM facts
)
SELECT CAST(event_time AS DATE) AS event_date, event_time, institution_id, platform, play_type, action, role, uid, stream_id,
       COALESCE(ip, '-') AS ip, MIN(dt) AS landed, value
FROM timed
GROUP BY ALL
