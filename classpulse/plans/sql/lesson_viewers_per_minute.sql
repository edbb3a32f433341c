-- Distinct viewers with a heartbeat and heartbeat count per lesson stream and UTC minute.
WITH lines AS (
    SELECT value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
), facts AS (
    SELECT to_timestamp(COALESCE(TRY_CAST(json_extract_string(value, '$.nginx_time') AS BIGINT), 1000) / 1000.0) AS ts,
           COALESCE(TRY_CAST(json_extract_string(value, '$.institution_id') AS INTEGER), -1) AS institution_id,
           COALESCE(TRY_CAST(json_extract_string(value, '$.platform') AS INTEGER), -1) AS platform,
           COALESCE(json_extract_string(value, '$.action'), '-') AS action,
           COALESCE(json_extract_string(value, '$.uid'), '-') AS uid,
           COALESCE(json_extract_string(value, '$.stream_id'), '-') AS stream_id
    FROM (SELECT * FROM lines WHERE ok)
)
SELECT institution_id, stream_id, date_trunc('minute', ts) AS minute,
       COUNT(DISTINCT uid) AS viewers, COUNT(*) AS heartbeats
FROM facts
WHERE platform IN (2, 3) AND uid <> '-' AND action = 'heartbeat'
GROUP BY ALL
