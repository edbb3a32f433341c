-- Per teacher, institution and landing day: lessons, teaching seconds and the audience of the teacher's streams.
WITH lines AS (
    SELECT dt, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM decoded_events
), facts AS (
    SELECT dt,
           COALESCE(TRY_CAST(json_extract_string(value, '$.nginx_time') AS BIGINT), 1000) AS ms,
           COALESCE(TRY_CAST(json_extract_string(value, '$.institution_id') AS INTEGER), -1) AS institution_id,
           COALESCE(TRY_CAST(json_extract_string(value, '$.platform') AS INTEGER), -1) AS platform,
           COALESCE(TRY_CAST(json_extract_string(value, '$.play_type') AS INTEGER), -1) AS play_type,
           COALESCE(json_extract_string(value, '$.action'), '-') AS action,
           COALESCE(json_extract_string(value, '$.role'), '-') AS role,
           COALESCE(json_extract_string(value, '$.uid'), '-') AS uid,
           COALESCE(json_extract_string(value, '$.stream_id'), '-') AS stream_id
    FROM (SELECT * FROM lines WHERE ok)
), teach AS (
    SELECT dt, uid AS id, institution_id, stream_id, action, ms,
           LEAD(action) OVER w AS next_action, LEAD(ms) OVER w AS next_ms
    FROM facts
    WHERE role IN ('t', 'a') AND uid <> '-'
    WINDOW w AS (PARTITION BY dt, uid, institution_id, stream_id,
                              action IN ('startpublish', 'stoppublish') AND ms <> 1000
                 ORDER BY ms, action)
), teachers AS (
    SELECT dt, id, institution_id,
           COUNT(CASE WHEN action = 'startpublish' THEN 1 END) AS lesson_num,
           COUNT(DISTINCT CASE WHEN action = 'startpublish' THEN stream_id END) AS lesson_distinct_num,
           CAST(COALESCE(SUM(CASE WHEN action = 'startpublish' AND ms <> 1000 AND next_action = 'stoppublish'
                                  THEN floor((next_ms - ms) / 1000.0) END), 0) AS BIGINT) AS lesson_time
    FROM teach
    GROUP BY dt, id, institution_id
), assigned AS (
    SELECT DISTINCT institution_id, stream_id, teacher_id FROM lesson_dim WHERE teacher_id IS NOT NULL
), audience AS (
    SELECT f.dt, a.teacher_id AS id, f.institution_id,
           COUNT(DISTINCT f.uid) AS student_num,
           COUNT(CASE WHEN f.action = 'startplay' AND f.play_type = 2 THEN 1 END) AS study_play_num,
           CAST(SUM(CASE WHEN f.action = 'heartbeat' AND f.play_type = 2 THEN 30 ELSE 0 END) AS BIGINT) AS study_play_time,
           COUNT(CASE WHEN f.action = 'startplay' AND f.play_type = 1 THEN 1 END) AS study_live_num,
           CAST(SUM(CASE WHEN f.action = 'heartbeat' AND f.play_type = 1 THEN 30 ELSE 0 END) AS BIGINT) AS study_live_time
    FROM facts f
    JOIN assigned a ON a.institution_id = f.institution_id AND a.stream_id = f.stream_id
    WHERE f.platform IN (2, 3) AND f.uid <> '-'
    GROUP BY f.dt, a.teacher_id, f.institution_id
)
SELECT t.id, COALESCE(p.name, '-') AS name, t.institution_id, t.lesson_num, t.lesson_distinct_num, t.lesson_time,
       COALESCE(a.student_num, 0) AS student_num,
       COALESCE(a.study_play_num, 0) AS study_play_num, COALESCE(a.study_play_time, 0) AS study_play_time,
       COALESCE(a.study_live_num, 0) AS study_live_num, COALESCE(a.study_live_time, 0) AS study_live_time,
       t.dt
FROM teachers t
LEFT JOIN audience a ON a.dt = t.dt AND a.id = t.id AND a.institution_id = t.institution_id
LEFT JOIN person_profiles p ON p.id = t.id
