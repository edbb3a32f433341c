-- Lesson rows reduced per (institution, stream); rows beginning before 2024-03-11 replaced by versions from 2024-03-09.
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
