-- Runs of a student's events on a stream with gaps of at most 300 seconds; equal lines count once.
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
), viewed AS (
    SELECT DISTINCT value, uid, institution_id, stream_id, action, ms
    FROM facts
    WHERE platform IN (2, 3) AND institution_id <> -1 AND uid <> '-' AND stream_id <> '-' AND ms > 1000 AND ms <= 253402300799999
), marked AS (
    SELECT *, COALESCE(ms - LAG(ms) OVER (PARTITION BY uid, institution_id, stream_id ORDER BY ms, value) > 300000, true) AS starts
    FROM viewed
), numbered AS (
    SELECT *, SUM(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY uid, institution_id, stream_id ORDER BY ms, value) AS session
    FROM marked
)
SELECT uid, institution_id, stream_id,
       to_timestamp(MIN(ms) / 1000.0) AS begin_time, to_timestamp(MAX(ms) / 1000.0) AS end_time,
       COUNT(CASE WHEN action = 'startplay' THEN 1 END) AS lesson_num,
       30 * COUNT(CASE WHEN action = 'heartbeat' THEN 1 END) AS listen_time
FROM numbered
GROUP BY uid, institution_id, stream_id, session
