-- Daily institution metrics keyed by the UTC date of each event's own epoch-millisecond time.
WITH lines AS (
    SELECT value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
), facts AS (
    SELECT CAST(to_timestamp(COALESCE(TRY_CAST(json_extract_string(value, '$.nginx_time') AS BIGINT), 1000) / 1000.0)
                AT TIME ZONE 'UTC' AS DATE) AS dt,
           COALESCE(TRY_CAST(json_extract_string(value, '$.institution_id') AS INTEGER), -1) AS institution_id,
           COALESCE(TRY_CAST(json_extract_string(value, '$.platform') AS INTEGER), -1) AS platform,
           COALESCE(TRY_CAST(json_extract_string(value, '$.play_type') AS INTEGER), -1) AS play_type,
           COALESCE(json_extract_string(value, '$.action'), '-') AS action,
           COALESCE(json_extract_string(value, '$.role'), '-') AS role,
           COALESCE(json_extract_string(value, '$.uid'), '-') AS uid,
           COALESCE(json_extract_string(value, '$.stream_id'), '-') AS stream_id
    FROM (SELECT * FROM lines WHERE ok)
)
SELECT f.institution_id AS id,
       COALESCE(d.name, '-') AS name,
       COALESCE(d.type, -1) AS type,
       1 AS lesson_type,
       COUNT(DISTINCT CASE WHEN platform IN (2, 3) AND uid <> '-' THEN uid END) AS student_num,
       COUNT(CASE WHEN platform IN (2, 3) AND action = 'startplay' THEN 1 END) AS lesson_num,
       COUNT(DISTINCT CASE WHEN action = 'startpublish' AND role IN ('t', 'a') THEN stream_id END) AS lesson_distinct_num,
       CAST(SUM(CASE WHEN platform IN (2, 3) AND action = 'heartbeat' THEN 30 ELSE 0 END) AS BIGINT) AS listen_time,
       f.play_type, f.platform, f.dt
FROM facts f
LEFT JOIN institution_dim d ON f.institution_id = d.id
GROUP BY f.institution_id, d.name, d.type, f.play_type, f.platform, f.dt
