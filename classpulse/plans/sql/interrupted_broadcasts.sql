-- Publish events followed by more than 1800 seconds of silence, with no stop since the last start.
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
), publishes AS (
    SELECT DISTINCT institution_id, stream_id, action, ms
    FROM facts
    WHERE action IN ('startpublish', 'uploadspeed', 'stoppublish') AND institution_id <> -1 AND stream_id <> '-'
      AND ms > 1000 AND ms <= 253402300799999
), times AS (
    SELECT DISTINCT institution_id, stream_id, ms FROM publishes
), following AS (
    SELECT *, LEAD(ms) OVER (PARTITION BY institution_id, stream_id ORDER BY ms) AS next_ms FROM times
), silences AS (
    SELECT * FROM following WHERE next_ms IS NULL OR next_ms - ms > 1800000
), history AS (
    SELECT s.institution_id, s.stream_id, s.ms, s.next_ms,
           MAX(CASE WHEN p.action = 'startpublish' THEN p.ms END) AS started,
           MAX(CASE WHEN p.action = 'stoppublish' THEN p.ms END) AS stopped
    FROM silences s JOIN publishes p ON s.institution_id = p.institution_id AND s.stream_id = p.stream_id AND p.ms <= s.ms
    GROUP BY s.institution_id, s.stream_id, s.ms, s.next_ms
)
SELECT institution_id, stream_id, to_timestamp(ms / 1000.0) AS last_time, to_timestamp(next_ms / 1000.0) AS next_time
FROM history
WHERE stopped IS NULL OR stopped < started
