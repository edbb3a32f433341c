-- Decoded JSON lines bound to ten named text fields; absent or null fields are NULL.
WITH lines AS (
    SELECT value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
)
SELECT json_extract_string(value, '$.nginx_ip') AS nginx_ip,
       json_extract_string(value, '$.nginx_time') AS nginx_time,
       json_extract_string(value, '$.uid') AS uid,
       json_extract_string(value, '$.institution_id') AS institution_id,
       json_extract_string(value, '$.platform') AS platform,
       json_extract_string(value, '$.play_type') AS play_type,
       json_extract_string(value, '$.action') AS action,
       json_extract_string(value, '$.role') AS role,
       json_extract_string(value, '$.stream_id') AS stream_id,
       json_extract_string(value, '$.es_time') AS es_time
FROM (SELECT * FROM lines WHERE ok)
