-- Lines without a user take the one seen nearest in time, at most 300 seconds away, on the same device and stream.
WITH facts AS (
    SELECT dt, value,
           CASE WHEN regexp_matches(json_extract_string(value, '$.nginx_time'), '^-?[0-9]+$')
                THEN TRY_CAST(json_extract_string(value, '$.nginx_time') AS BIGINT) END AS ms,
           COALESCE(TRY_CAST(json_extract_string(value, '$.institution_id') AS INTEGER), -1) AS institution_id,
           COALESCE(TRY_CAST(json_extract_string(value, '$.platform') AS INTEGER), -1) AS platform,
           COALESCE(json_extract_string(value, '$.action'), '-') AS action,
           COALESCE(json_extract_string(value, '$.uid'), '-') AS uid,
           COALESCE(json_extract_string(value, '$.guid'), '-') AS guid,
           COALESCE(json_extract_string(value, '$.stream_id'), '-') AS stream_id
    FROM (SELECT * FROM decoded_events WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
), placed AS (
    SELECT DISTINCT uid, guid, stream_id, ms FROM facts
    WHERE guid <> '-' AND stream_id <> '-' AND ms > 1000 AND ms <= 253402300799999
), near AS (
    SELECT a.guid, a.stream_id, a.ms, k.uid AS near_uid
    FROM placed a JOIN placed k ON a.guid = k.guid AND a.stream_id = k.stream_id AND ABS(a.ms - k.ms) <= 300000
    WHERE a.uid = '-' AND k.uid <> '-'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY a.guid, a.stream_id, a.ms ORDER BY ABS(a.ms - k.ms), k.uid) = 1
)
SELECT dt, value, CASE WHEN uid = '-' THEN COALESCE(near_uid, '-') ELSE uid END AS uid, uid = '-' AND near_uid IS NOT NULL AS filled
FROM facts LEFT JOIN near USING (guid, stream_id, ms)
