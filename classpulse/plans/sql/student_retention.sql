-- Students of each institution by first viewing date, and those active on each day since.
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
), active AS (
    SELECT DISTINCT institution_id, uid, CAST(to_timestamp(ms / 1000.0) AS DATE) AS day
    FROM facts
    WHERE platform IN (2, 3) AND institution_id <> -1 AND uid <> '-' AND ms > 1000 AND ms <= 253402300799999
), students AS (
    SELECT institution_id, uid, MIN(day) AS cohort_date FROM active GROUP BY ALL
), cohorts AS (
    SELECT institution_id, cohort_date, COUNT(*) AS cohort_size FROM students GROUP BY ALL
)
SELECT institution_id, cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, cohort_size,
       COUNT(*) AS student_num, COUNT(*) / cohort_size AS retention
FROM active JOIN students USING (institution_id, uid) JOIN cohorts USING (institution_id, cohort_date)
GROUP BY institution_id, cohort_date, day, cohort_size
