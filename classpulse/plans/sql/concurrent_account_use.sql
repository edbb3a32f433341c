-- Streams that each account watches between any two moments at which that can change.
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
), beats AS (
    SELECT uid, stream_id, ms FROM facts
    WHERE action = 'heartbeat' AND platform IN (2, 3) AND uid <> '-' AND stream_id <> '-' AND ms > 1000 AND ms <= 253402300799999
), moments AS (
    SELECT uid, ms AS moment FROM beats UNION SELECT uid, ms - 30000 FROM beats
), spans AS (
    SELECT uid, moment, LEAD(moment) OVER (PARTITION BY uid ORDER BY moment) - moment AS ms FROM moments
), watched AS (
    SELECT s.uid, s.moment, s.ms, COUNT(DISTINCT b.stream_id) AS streams
    FROM spans s JOIN beats b ON b.uid = s.uid AND b.ms - 30000 <= s.moment AND s.moment < b.ms
    GROUP BY s.uid, s.moment, s.ms
), listened AS (
    SELECT uid, 30 * COUNT(*) AS listen_time FROM beats GROUP BY uid
), peaks AS (
    SELECT uid, moment, streams FROM watched QUALIFY ROW_NUMBER() OVER (PARTITION BY uid ORDER BY streams DESC, moment) = 1
)
SELECT uid, ANY_VALUE(listen_time) AS listen_time, SUM(w.ms)::BIGINT AS watched_ms,
       COALESCE(SUM(w.ms) FILTER (w.streams >= 2), 0)::BIGINT AS shared_ms,
       ANY_VALUE(p.streams) AS peak_streams, to_timestamp(ANY_VALUE(p.moment) / 1000.0) AS peak_time
FROM watched w JOIN listened USING (uid) JOIN peaks p USING (uid)
GROUP BY uid
