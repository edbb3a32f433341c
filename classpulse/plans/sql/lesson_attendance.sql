-- Minutes of each scheduled live lesson in which a student was seen, over all its minutes.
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
), newest AS (
    WITH ranked AS (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY institution_id, stream_id
            ORDER BY begin_time DESC NULLS LAST, end_time DESC NULLS LAST, id ASC NULLS FIRST, name ASC NULLS FIRST,
                     teacher_id ASC NULLS FIRST, teacher_name ASC NULLS FIRST, type ASC NULLS FIRST, teach_type ASC NULLS FIRST
        ) AS rn
        FROM lesson_dim
    ), cur AS (
        SELECT * EXCLUDE (rn) FROM ranked
        WHERE rn = 1 AND (begin_time IS NULL OR begin_time < TIMESTAMPTZ '2024-03-11 00:00:00+00')
    ), chg_ranked AS (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY institution_id, stream_id
            ORDER BY begin_time DESC NULLS LAST, end_time DESC NULLS LAST, id ASC NULLS FIRST, name ASC NULLS FIRST,
                     teacher_id ASC NULLS FIRST, teacher_name ASC NULLS FIRST, type ASC NULLS FIRST, teach_type ASC NULLS FIRST
        ) AS rn
        FROM lesson_dim WHERE begin_time >= TIMESTAMPTZ '2024-03-09 00:00:00+00'
    ), chg AS (
        SELECT * EXCLUDE (rn) FROM chg_ranked WHERE rn = 1
    )
    SELECT id, stream_id, name, type, teach_type, begin_time, end_time, teacher_id, teacher_name, institution_id FROM chg
    UNION ALL
    SELECT id, stream_id, name, type, teach_type, begin_time, end_time, teacher_id, teacher_name, institution_id FROM cur
    WHERE NOT EXISTS (SELECT 1 FROM chg WHERE chg.institution_id = cur.institution_id AND chg.stream_id = cur.stream_id)
), lessons AS (
    SELECT institution_id, stream_id, begin_time, end_time, epoch_us(begin_time) AS b, epoch_us(end_time) AS e
    FROM newest WHERE type = 1 AND begin_time > TIMESTAMPTZ '1970-01-01 00:00:01+00' AND begin_time < end_time
)
SELECT institution_id, stream_id, uid, begin_time, end_time, to_timestamp(MIN(ms) / 1000.0) AS first_time,
       COUNT(DISTINCT (ms * 1000 - b) // 60000000) AS minutes_present,
       COUNT(DISTINCT (ms * 1000 - b) // 60000000) / CEIL((e - b) / 60000000.0) AS attendance
FROM facts JOIN lessons USING (institution_id, stream_id)
WHERE platform IN (2, 3) AND uid <> '-' AND ms > 1000 AND ms <= 253402300799999 AND ms * 1000 >= b AND ms * 1000 < e
GROUP BY institution_id, stream_id, uid, begin_time, end_time, b, e
