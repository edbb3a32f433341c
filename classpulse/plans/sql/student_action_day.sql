-- Per student, institution, play type, platform and landing day: plays, distinct streams played, time.
WITH lines AS (
    SELECT dt, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
), facts AS (
    SELECT dt,
           COALESCE(TRY_CAST(json_extract_string(value, '$.institution_id') AS INTEGER), -1) AS institution_id,
           COALESCE(TRY_CAST(json_extract_string(value, '$.platform') AS INTEGER), -1) AS platform,
           COALESCE(TRY_CAST(json_extract_string(value, '$.play_type') AS INTEGER), -1) AS play_type,
           COALESCE(json_extract_string(value, '$.action'), '-') AS action,
           COALESCE(json_extract_string(value, '$.uid'), '-') AS uid,
           COALESCE(json_extract_string(value, '$.stream_id'), '-') AS stream_id
    FROM (SELECT * FROM lines WHERE ok)
)
SELECT f.uid AS id, COALESCE(p.name, '-') AS name, f.institution_id,
       COUNT(CASE WHEN action = 'startplay' THEN 1 END) AS lesson_num,
       COUNT(DISTINCT CASE WHEN action = 'startplay' AND stream_id <> '-' THEN stream_id END) AS lesson_distinct_num,
       CAST(SUM(CASE WHEN action = 'heartbeat' THEN 30 ELSE 0 END) AS BIGINT) AS listen_time,
       f.play_type, f.platform, f.dt
FROM facts f
LEFT JOIN person_profiles p ON p.id = f.uid
WHERE f.platform IN (2, 3) AND f.uid <> '-'
GROUP BY f.uid, p.name, f.institution_id, f.play_type, f.platform, f.dt
